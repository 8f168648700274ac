"""Adaptive context-mixing range coder for a block of token ids.

Three models predict each id. The order-2 and order-1 models predict the id that recently followed the previous two ids
and the previous id, respectively; the order-0 model assigns probabilities from running counts. A mixer weights the
models by their past hit rates at the current confidence levels. All state is reset for each block.

For NumPy vectorization, a block is split into lanes of consecutive ids, each with its own 64-bit range coder.
Lanes advance in lockstep and share the models, which are updated after every step.

Block layout (little-endian): magic bytes, id count, CRC-32 of the ids and alphabet bitmap size (32 bits each); the
alphabet, a zlib-compressed bitmap of the ids present; the code word count per lane (16 bits); the code words in lane
order (32 bits); a CRC-32 of all preceding bytes. Ids are encoded as alphabet indices to keep the tables small.
"""

import struct
import zlib

import numpy as np

MAGIC = b"DFC2"
MAX_ALPHABET = 2**19
_HEADER_FORMAT = "<4sIII"
# Avoid a power of two, which would make all lanes contend for the same cache lines.
_IDS_PER_LANE = 500
# Steps between coding interval rebuilds, and the decay divisor: each rebuild reduces old counts by 1/8.
_STEPS_PER_UPDATE, _FADING = 24, 8
_PAIR_BITS = 17
# Intervals have 32 bits of precision: 12 for the model weights and 20 for the order-0 frequencies.
_WEIGHT_BITS, _SHARE_BITS = 12, 20
_ORDER_2, _ORDER_1, _ORDER_0 = range(3)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to ``MAX_ALPHABET - 1`` into an independently decodable block."""
    if ids.max(initial=0) >= MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must lie between 0 and {MAX_ALPHABET - 1}")
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[ids] = is_present[0] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    grid = np.zeros(num_lanes * num_steps, np.int32)
    grid[: len(ids)] = (is_present.cumsum(dtype=np.int32) - 1).take(ids)
    models = _ContextModels(is_present.sum(), num_lanes)
    encoder = _Encoder(num_lanes, num_steps)
    for actual in grid.reshape(num_lanes, num_steps).T.copy():
        predictions, weight_set = models.predict()
        is_miss = (predictions != actual).view(np.int8)
        both_missed = is_miss[_ORDER_2] & is_miss[_ORDER_1]
        weight_index = weight_set + (is_miss[_ORDER_2] + both_missed)
        encoder.put(*models.interval(weight_index, (actual + 1) * both_missed))
        models.learn(actual, weight_index)
    bitmap = zlib.compress(np.packbits(is_present))
    body = (
        struct.pack(_HEADER_FORMAT, MAGIC, len(ids), _checksum(ids), len(bitmap))
        + bitmap
        + encoder.finish()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into unsigned 32-bit ids. Raise ``ValueError`` if the block is corrupt."""
    if block[:4] != MAGIC or block[-4:] != struct.pack("<I", zlib.crc32(block[:-4])):
        raise ValueError("a token block is damaged: its bytes fail their checksum")
    _, num_ids, checksum, bitmap_size = struct.unpack_from(_HEADER_FORMAT, block)
    body = block[struct.calcsize(_HEADER_FORMAT) : -4]
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(zlib.decompress(body[:bitmap_size]), np.uint8))
    )
    num_lanes, num_steps = _lane_shape(num_ids)
    grid = np.empty((num_steps, num_lanes), "<u4")
    models = _ContextModels(len(alphabet), num_lanes)
    decoder = _Decoder(num_lanes, body[bitmap_size:])
    for step in range(num_steps):
        predictions, weight_set = models.predict()
        order, symbol = models.locate(weight_set, decoder.peek())
        weight_index = weight_set + order
        decoder.drop(*models.interval(weight_index, symbol))
        actual = predictions[_ORDER_2] * (order == _ORDER_2) + predictions[_ORDER_1] * (
            order == _ORDER_1
        )
        actual += symbol - (order == _ORDER_0)
        models.learn(actual, weight_index)
        grid[step] = alphabet.take(actual)
    ids = grid.T.ravel()[:num_ids]
    if _checksum(ids) != checksum:
        raise ValueError("a token block is damaged: its ids fail their checksum")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _ContextModels:
    """Model state maintained identically by the encoder and decoder.

    A *weight index* is a weight set offset plus a model order; a *symbol* is an id plus one. Symbol 0 marks a correct
    prediction and spans its model's entire interval. Each context slot stores a prediction, with a confidence counter
    in the low two bits. Coding intervals are initially rebuilt each time the step count doubles, then periodically
    until the end of the block. Old counts decay so that the models adapt to distribution shifts late in a block.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self.slots = np.zeros(2**_PAIR_BITS + alphabet_size, np.int32)
        self.contexts = np.zeros((2, num_lanes), np.intp)
        self.contexts[_ORDER_1] = 2**_PAIR_BITS
        self.last_hash = np.zeros(num_lanes, np.uint32)
        self.counts = np.zeros(alphabet_size, np.int64)
        self.wins = np.zeros((4 * 4 * 2, 3), np.int64)
        # Quantize frequencies more coarsely for small alphabets so the decoding table fits in the cache.
        self.grain = max(0, _SHARE_BITS - 5 - int(alphabet_size).bit_length())
        self.steps, self.uncounted = 0, []
        self._rescale()

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's two predictions and the weight set selected by their confidence and agreement."""
        self.held = self.slots.take(self.contexts)
        self.guesses, self.trust = self.held >> 2, (self.held & 3).astype(np.int8)
        agree = self.guesses[_ORDER_2] == self.guesses[_ORDER_1]
        return self.guesses, (
            (self.trust[_ORDER_2] * 8 + self.trust[_ORDER_1] * 2 + agree) * 3
        ).astype(np.intp)

    def interval(
        self, weight_index: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of a symbol's interval in the mixed distribution, scaled to 2**32."""
        weight = self.weights.take(weight_index)
        symbol = symbol.astype(np.intp)
        start = self.weight_starts.take(weight_index) + weight * self.share_starts.take(
            symbol
        )
        return start, weight * self.shares.take(symbol)

    def locate(
        self, weight_set: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the model order and symbol whose interval contains ``point``."""
        if self.symbol_at is None:
            symbols = np.arange(
                1, len(self.shares), dtype=np.min_scalar_type(len(self.shares))
            )
            self.symbol_at = np.repeat(symbols, self.shares[1:] >> self.grain)
        order0_index = weight_set + _ORDER_0
        start = self.weight_starts.take(order0_index)
        both_missed = point >= start
        order = (point >= self.weight_starts.take(weight_set + _ORDER_1)).view(
            np.int8
        ) + both_missed
        cumulative_freq = (
            (point - start) * both_missed // self.weights.take(order0_index)
        )
        return (
            order,
            self.symbol_at.take(cumulative_freq >> self.grain).astype(np.int32)
            * both_missed,
        )

    def learn(self, actual: np.ndarray, weight_index: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. Replace predictions that miss at zero confidence."""
        is_hit = self.guesses == actual
        new_slot = actual << 2
        delta = (is_hit & (self.trust < 3)).view(np.int8) - (~is_hit).view(np.int8)
        # When lanes share a context slot, the last write wins.
        self.slots[self.contexts.ravel()] = (
            new_slot + (is_hit | (self.trust > 0)) * (self.held + delta - new_slot)
        ).ravel()
        unsigned = actual.view(np.uint32)
        self.contexts[_ORDER_2] = (
            (self.last_hash + unsigned) * np.uint32(0x9E3779B1)
        ) >> (32 - _PAIR_BITS)
        self.contexts[_ORDER_1] = actual + 2**_PAIR_BITS
        self.last_hash = unsigned * np.uint32(0x85EBCA6B)
        self._count(actual, weight_index)

    def _count(self, actual: np.ndarray, weight_index: np.ndarray) -> None:
        self.steps += 1
        self.uncounted.append((actual, weight_index))
        if len(self.uncounted) >= min(self.steps / 2, _STEPS_PER_UPDATE):
            ids, weight_indices = map(np.concatenate, zip(*self.uncounted))
            self.counts += (
                np.bincount(ids, minlength=len(self.counts)) - self.counts // _FADING
            )
            self.wins += (
                np.bincount(weight_indices, minlength=self.wins.size).reshape(
                    self.wins.shape
                )
                - self.wins // _FADING
            )
            self.uncounted.clear()
            self._rescale()

    def _rescale(self) -> None:
        weights = _scale_counts(self.wins + 1, _WEIGHT_BITS)
        freqs = (
            _scale_counts(self.counts * 2 + 1, _SHARE_BITS - self.grain) << self.grain
        )
        self.weights = weights.ravel().astype(np.uint32)
        self.weight_starts = (
            ((weights.cumsum(axis=1) - weights) << _SHARE_BITS)
            .ravel()
            .astype(np.uint32)
        )
        self.shares = np.append(2**_SHARE_BITS, freqs).astype(np.uint32)
        self.share_starts = np.append(0, freqs.cumsum() - freqs).astype(np.uint32)
        self.symbol_at = None


def _scale_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of counts proportionally to positive integers that sum to at most 2**bits."""
    return 1 + counts * (2**bits - counts.shape[-1]) // counts.sum(
        axis=-1, keepdims=True
    )


class _Encoder:
    """Per-lane range encoder. A carry from ``low`` is stored in bit 32 of the next word and propagated by ``finish``."""

    def __init__(self, num_lanes: int, num_steps: int):
        self.low = np.zeros(num_lanes, np.uint64)
        self.range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self.carry = np.zeros(num_lanes, bool)
        self.words = np.zeros((num_steps + 2, num_lanes), np.uint64)
        self.cursor = np.arange(num_lanes)

    def put(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self.range >> 32
        offset = unit * start
        self.low += offset
        self.carry |= self.low < offset
        self.range = unit * width
        self._shift_out((self.range < 2**32).nonzero()[0])

    def finish(self) -> bytes:
        num_lanes = len(self.low)
        self._shift_out(np.arange(num_lanes))
        self._shift_out(np.arange(num_lanes))
        lengths = self.cursor // num_lanes
        words = self.words[: lengths.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> 32
        is_written = np.arange(len(words)) < lengths[:, None]
        return (
            lengths.astype("<u2").tobytes()
            + words.astype("<u4").T[is_written].tobytes()
        )

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self.low.take(lanes)
        cursor = self.cursor.take(lanes)
        self.words.ravel()[cursor] = (low >> 32) | (
            self.carry.take(lanes).astype(np.uint64) << 32
        )
        self.cursor[lanes], self.low[lanes], self.carry[lanes] = (
            cursor + len(self.low),
            low << 32,
            False,
        )
        self.range[lanes] = self.range.take(lanes) << 32


class _Decoder:
    """Inverse of ``_Encoder``. ``code`` is the offset of each lane's encoded value from the lower bound of its range."""

    def __init__(self, num_lanes: int, payload: bytes):
        lengths = np.frombuffer(payload, "<u2", num_lanes).astype(np.intp)
        self.words = np.frombuffer(payload[2 * num_lanes :], "<u4")
        offsets = lengths.cumsum() - lengths
        self.code = (self.words[offsets].astype(np.uint64) << 32) | self.words[
            offsets + 1
        ]
        self.range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self.cursor = offsets + 2

    def peek(self) -> np.ndarray:
        return (self.code // (self.range >> 32)).astype(np.uint32)

    def drop(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self.range >> 32
        self.code -= unit * start
        self.range = unit * width
        lanes = (self.range < 2**32).nonzero()[0]
        cursor = self.cursor.take(lanes)
        self.code[lanes], self.cursor[lanes] = (
            self.code.take(lanes) << 32
        ) | self.words.take(cursor), cursor + 1
        self.range[lanes] = self.range.take(lanes) << 32

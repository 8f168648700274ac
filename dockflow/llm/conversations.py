"""Repair the structure of conversations for chat training.

Spark sorts the messages, detects faults and applies the edits. The parser in ``repair_grammar`` receives only one
symbol per message. A typical conversation fits in one *section* and is shuffled once. Longer ones are split into
sections by range partitioning; these are parsed independently and reconciled using a fixed-size summary of each.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from dockflow.llm import repair_grammar as grammar
from dockflow.runtime import broadcast_if_small, materialize

FAULTS = ("blank", "duplicate", "truncated")
_METRIC_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_MESSAGE_COLUMNS = ("turn", "role", "text")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_CELL_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "cost": pa.int64(), "audit": pa.string()})
)
_SECTION_CHOICE_SCHEMA = pa.schema(
    {
        "section": pa.int64(),
        "rank": pa.int32(),
        "ending": pa.string(),
        "first_turn": pa.int64(),
        "all_turns": pa.int64(),
        "previous": pa.struct({"turn": pa.int64(), "initial": pa.string()}),
    }
)
_REPORT_BATCH_SIZE = 4096


def repair_conversations(
    messages: DataFrame, *, section_messages: int = 256
) -> DataFrame:
    """Repair ``messages`` (conv_id, turn, role, text) at minimum edit cost, returning one row per section.

    Each row has conv_id, ``section`` (ascending), ``is_whole`` (the conversation was not split), the
    ``_METRIC_COUNT_COLUMNS``, ``audit`` (the section's part of the edit script) and ``repaired`` (its messages as
    turn, role, text and edit, with the conversation's turns renumbered from 0).

    Messages are ordered by turn (nulls first), role and text. Roles are identified by their first letter, and a null
    role or text is treated as empty. Each message is tagged with the first fault that applies: ``blank``, ``duplicate``
    (same role and text as an earlier message, including duplicate rows) or ``truncated`` (no sentence terminator at the
    end). ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions.

    Texts are never truncated, rows with a null conv_id form one conversation, other columns are ignored, and empty
    input returns no rows. ``section_messages`` limits the input messages per section and does not affect the repairs.
    """
    if section_messages < 1:
        raise ValueError("a section needs at least one message")
    df = messages.selectExpr(
        "conv_id",
        "bigint(turn)",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    message_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        message_counts.where(F.col("count") > section_messages)
    )
    if long_ids.isEmpty():
        return _apply_edits(_parse_short_conversations(df))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    parsed_short = _parse_short_conversations(df.join(long_ids, is_long, "anti"))
    parsed_long = _parse_long_conversations(
        df.join(long_ids, is_long, "semi"), section_messages
    )
    return _apply_edits(parsed_short).union(_apply_edits(parsed_long))


def get_repaired_messages(sections: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into messages: conv_id, turn, role, text and ``edit`` (K, R or I)."""
    return sections.select("conv_id", F.inline("repaired"))


def build_repair_report(sections: DataFrame) -> DataFrame:
    """Return each conversation's ``_METRIC_COUNT_COLUMNS``, ``audit`` and SHA-256 of its repaired ``role:text`` lines.

    Hashing is sequential, so the sections of a long conversation are streamed in order, one batch at a time.
    """
    lines = F.array_join(
        F.transform("repaired", lambda row: F.concat_ws(":", row["role"], row["text"])),
        "\n",
    )
    report_columns = ("conv_id", *_METRIC_COUNT_COLUMNS, "audit")
    short_reports = sections.where("is_whole").select(
        *report_columns, F.sha2(lines, 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(short_reports.schema)

    def aggregate_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        reports = (
            _build_report_row(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for report_batch in batched(reports, _REPORT_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(report_batch), schema)

    split_sections = sections.where("NOT is_whole").select(
        *report_columns, "section", lines.alias("lines")
    )
    sorted_sections = split_sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return short_reports.union(
        sorted_sections.mapInArrow(aggregate_sections, short_reports.schema)
    )


def _build_report_row(conv_id: object, sections: Iterator[dict]) -> dict:
    totals, scripts, digest, separator = (
        dict.fromkeys(_METRIC_COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for section in sections:
        totals = {name: total + section[name] for name, total in totals.items()}
        scripts.append(section["audit"])
        if section["lines"]:
            digest.update((separator + section["lines"]).encode())
            separator = "\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(scripts),
        "repaired_sha256": digest.hexdigest(),
    }


def _parse_short_conversations(messages: DataFrame) -> DataFrame:
    """Collect each conversation into a single section and compute its edit script."""

    @F.arrow_udf("string")
    def find_edit_scripts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = grammar.Parser()
        for batch in batches:
            patterns = batch.dictionary_encode()
            scripts = [
                grammar.best_edit_script(parser.cell(symbols))
                for symbols in patterns.dictionary.to_pylist()
            ]
            yield pa.array(scripts, pa.string()).take(patterns.indices)

    def dedup_key(message: Column) -> Column:
        return F.array(message["role"], message["text"])

    def tag_message(message: Column, index: Column) -> Column:
        return _tag_fault(
            message,
            F.exists(
                F.slice("messages", 1, index),
                lambda x: dedup_key(x) == dedup_key(message),
            ),
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into filters on its result, including inferred ones.
    parse_udf = find_edit_scripts.asNondeterministic()
    return (
        messages.repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_MESSAGE_COLUMNS))).alias("messages")
        )
        .withColumn("messages", F.transform("messages", tag_message))
        .withColumn("audit", parse_udf(_symbols()))
        .withColumn("all_turns", _count_remaining_turns(F.col("audit")))
        .withColumn("previous", F.lit(None).cast("struct<turn: long, initial: string>"))
        .selectExpr("*", "0L AS section", "true AS is_whole", "0L AS first_turn")
    )


def _parse_long_conversations(messages: DataFrame, section_messages: int) -> DataFrame:
    """Split long conversations into sections and compute each section's part of the edit script.

    A section's summary (``outline``) is its parse cell with each edit script replaced by its sort rank in that cell.
    """

    @F.arrow_udf("array<struct<name: string, cost: long, audit: string>>")
    def parse_section(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = grammar.Parser()
        for batch in batches:
            cells = map(parser.cell, batch.to_pylist())
            yield pa.array(
                [[(name, *entry) for name, entry in cell.items()] for cell in cells],
                _CELL_TYPE,
            )

    def summarise_entry(entry: Column) -> Column:
        rank = F.array_position(sorted_scripts, entry["audit"]).alias("rank")
        return F.struct(
            entry["name"],
            entry["cost"],
            rank,
            _count_remaining_turns(entry["audit"]).alias("turns"),
        )

    sections = materialize(
        _split_into_sections(messages, section_messages).withColumn(
            "cell", parse_section(_symbols())
        )
    )
    sorted_scripts = F.sort_array("cell.audit")
    last = _comparison_key(F.element_at("messages", -1))
    choices = (
        sections.select(
            "conv_id",
            "section",
            F.transform("cell", summarise_entry).alias("outline"),
            last.alias("last"),
        )
        .groupBy("conv_id")
        .applyInArrow(_reconcile_sections, from_arrow_schema(_SECTION_CHOICE_SCHEMA))
    )
    edit_script = F.concat(F.element_at(sorted_scripts, F.col("rank")), "ending")
    return sections.join(choices, "section").withColumns(
        {"audit": edit_script, "is_whole": F.lit(False)}
    )


def _split_into_sections(messages: DataFrame, section_messages: int) -> DataFrame:
    """Tag faults and group messages into sections. Range partitioning also splits identical rows, avoiding hot keys."""
    sort_keys = ("conv_id", *_MESSAGE_COLUMNS)
    with_row_ids = materialize(
        messages.withColumn("serial", F.monotonically_increasing_id())
    )
    partitioned = with_row_ids.repartitionByRange(
        *sort_keys, "serial"
    ).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize the row ids to keep them stable across both reads.
    numbered = materialize(
        partitioned.withColumn("serial", F.monotonically_increasing_id())
    )
    first_occurrences = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("serial").alias("first")
    )
    message = _tag_fault(F.struct(*_MESSAGE_COLUMNS), F.col("first").isNull()).alias(
        "message"
    )
    return (
        numbered.join(
            first_occurrences.select("first"), F.col("serial") == F.col("first"), "left"
        )
        .groupBy("conv_id", F.expr(f"serial div {section_messages}").alias("section"))
        .agg(
            F.sort_array(F.collect_list(F.struct("serial", message))).alias("numbered")
        )
        .selectExpr(
            "conv_id", "numbered[0].serial AS section", "numbered.message AS messages"
        )
    )


def _reconcile_sections(outlined: pa.Table) -> pa.Table:
    """Parse a conversation from its section summaries. The resulting edit script lists each section's chosen rank."""
    outlined = outlined.sort_by("section")
    summaries = [
        [tuple(entry.values()) for entry in summary.as_py()]
        for summary in outlined["outline"]
    ]
    cells = [
        {name: (cost, str(rank)) for name, cost, rank, _ in summary}
        for summary in summaries
    ]
    edit_script = grammar.best_edit_script(grammar.join_spans(cells))
    ranks = list(map(int, edit_script[: len(cells)]))
    trailing_edits = edit_script[len(cells) :]
    turn_counts = [
        next(n for _, _, rank, n in summary if rank == chosen)
        for summary, chosen in zip(summaries, ranks)
    ]
    *turn_offsets, total_turns = accumulate(turn_counts, initial=0)
    choices = {
        "section": outlined["section"],
        "rank": ranks,
        "ending": [""] * (len(cells) - 1) + [trailing_edits],
        "first_turn": turn_offsets,
        "all_turns": [total_turns + len(trailing_edits)] * len(cells),
        "previous": [None, *outlined["last"].to_pylist()[:-1]],
    }
    return pa.table(choices, schema=_SECTION_CHOICE_SCHEMA)


def _tag_fault(message: Column, is_duplicate: Column) -> Column:
    """Add a ``fault`` field with the first fault that applies to the message, or null if none does."""
    last_char = F.right(F.rtrim(message["text"], F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    return message.withField("fault", fault)


def _comparison_key(message: Column) -> Column:
    """Return the turn number and role initial used to compare adjacent messages."""
    return F.struct(
        message["turn"].alias("turn"),
        F.left(message["role"], F.lit(1)).alias("initial"),
    )


def _symbols() -> Column:
    def to_symbol(message: Column) -> Column:
        initial = _comparison_key(message)["initial"]
        fault = message["fault"]
        role = F.when(initial.isin(*"sua"), initial).otherwise("o")
        return (
            F.when(fault.isNull(), role)
            .when(fault == "truncated", F.upper(role))
            .otherwise(grammar.UNUSABLE)
        )

    return F.array_join(F.transform("messages", to_symbol), "")


def _count_remaining_turns(edit_script: Column) -> Column:
    return F.length(F.replace(edit_script, F.lit("D"))).cast("long")


def _apply_edits(sections: DataFrame) -> DataFrame:
    """Count the faults in each section and apply its edit script.

    A repaired conversation alternates roles and ends with the assistant, so new roles follow from the offset to its end.
    """

    def build_steps(message: Column, edits: Column) -> Column:
        return F.transform(
            F.split(edits, ""),
            lambda edit: F.struct(
                edit.alias("edit"), F.when(edit != "I", message).alias("of")
            ),
        )

    def compute_step_cost(step: Column) -> Column:
        edits = (grammar.KEEP, grammar.REROLE, grammar.DELETE, grammar.INSERT)
        penalty = F.when(
            (step["of"]["fault"] == "truncated") & (step["edit"] != "D"),
            grammar.TRUNCATION_COST,
        )
        return F.coalesce(
            *(F.when(step["edit"] == code, cost) for cost, code in edits)
        ) + penalty.otherwise(0)

    def apply_step(step: Column, index: Column) -> Column:
        turn = F.col("first_turn") + index
        new_role = F.when((F.col("all_turns") - turn) % 2 == 0, "user").otherwise(
            "assistant"
        )
        role = F.when(step["edit"] == "K", step["of"]["role"]).otherwise(new_role)
        text = F.ifnull(step["of"]["text"], F.lit(""))
        return F.struct(
            turn.alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def compare_with_previous(message: Column, index: Column) -> Column:
        previous = F.when(
            index > 0, _comparison_key(F.get("messages", index - 1))
        ).otherwise(F.col("previous"))
        return F.struct(
            F.greatest(message["turn"] - previous["turn"] - 1, F.lit(0)).alias("gaps"),
            F.concat(previous["initial"], _comparison_key(message)["initial"]).alias(
                "pair"
            ),
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: acc + value
        )

    def count_faults(fault_type: str) -> Column:
        return F.size(F.filter("messages.fault", lambda fault: fault == fault_type))

    edits_by_message = F.regexp_extract_all("audit", F.lit("I*[DKR]|I+"), 0)
    counts = {
        "gaps": sum_array(F.col("borders.gaps")),
        **{fault_type: count_faults(fault_type) for fault_type in FAULTS},
        "illegal": F.size(
            F.filter("borders.pair", lambda pair: ~pair.isin(*grammar.LEGAL_PAIRS))
        ),
        "cost": sum_array(F.transform("steps", compute_step_cost)),
    }
    return (
        sections.withColumn(
            "steps", F.flatten(F.zip_with("messages", edits_by_message, build_steps))
        )
        .withColumn("borders", F.transform("messages", compare_with_previous))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn(
            "repaired",
            F.transform(
                F.filter("steps", lambda step: step["edit"] != "D"), apply_step
            ),
        )
        .select(
            "conv_id",
            "section",
            "is_whole",
            *_METRIC_COUNT_COLUMNS,
            "audit",
            "repaired",
        )
    )

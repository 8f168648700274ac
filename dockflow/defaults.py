"""Default operating parameters of a bike-share scheme. Job arguments override these."""

HOURS_PER_DAY = 24
COORDINATE_DIGITS = 5
INITIAL_BIKES = 5
STATION_DOCKS = 10
HOTSPOTS = 10
REGIONS_PER_CITY = 3

# Van parameters, in order: GBP per scheduled hour, litres per 100 km, GBP per litre and stops per hour.
HOURLY_WAGE = 9.20
LITRES_PER_100_KM = 7.6
FUEL_PRICE = 1.20
STOPS_PER_HOUR = 6
# Maximum number of hours a stop may be moved to fall within a van's shift.
LEEWAY_HOURS = 2

# Straight-line distance multiplier and speed used to estimate legs that have no road data.
DETOUR_FACTOR = 1.2
VAN_SPEED_KMH = 30.0

# City id assigned to files from a single-city scheme, which do not specify one.
SINGLE_CITY_ID = 1

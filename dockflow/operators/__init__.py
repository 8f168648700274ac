"""DataFrame transformations. ``by`` specifies the grouping keys that identify a city, week or schedule."""

CITY_KEYS = ("city_id",)
CITY_WEEK_KEYS = ("city_id", "week_start")
SCHEDULE_KEYS = ("city_id", "region", "plan_date")
SCHEDULE_HOUR_KEYS = (*SCHEDULE_KEYS, "t")

"""As-of lookups: the first event of the same key after each row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

_KEY, _DAY, _TIME, _KIND, _EVENT = "_asof_key", "_asof_day", "_asof_time", "_asof_kind", "_asof_event"
_SAME_DAY, _LATER_DAY = "_asof_same_day", "_asof_later_day"
# groups that rows without a key or time are spread over
_UNKEYED_BUCKETS = 4096


def _day_number(time: str) -> F.Column:
    return F.unix_date(F.to_date(F.col(time)))


def first_after(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, out: str
) -> DataFrame:
    """Every ``left`` row with ``out``: the earliest ``right_time`` of the same
    ``key`` strictly after the row's ``left_time`` (NULL if there is none).

    No window ever spans all of one key's rows, so a key holding a large share
    of the data never lands whole in one task:

    * times on the row's own calendar day come from a window partitioned by
      (key, day) over the left rows and the right events of that day;
    * times on later days come from a window over one pre-aggregated row per
      (key, day) (the day's first right event, or the day a left row falls
      on), so its size per key is bounded by the number of calendar days.

    Both windows take a running ``min`` in descending time order over a frame
    that ends at the current row, which Spark evaluates in a single pass. At
    equal times left rows sort first, so an event at exactly the row's own
    time is not "after" it. Left rows with a NULL key or time get NULL: they
    take a NULL key, which no event has, and a hash bucket in place of the
    day, so however many there are they spread over many small groups. Right
    rows with a NULL key or time are ignored.
    """
    time_type = right.schema[right_time].dataType
    no_event = F.lit(None).cast(time_type)
    valid = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    hashable = [F.col(f.name) for f in left.schema.fields if not isinstance(f.dataType, MapType)]
    bucket = F.pmod(F.xxhash64(*hashable), F.lit(_UNKEYED_BUCKETS)).cast("int")
    rows = (
        left.withColumn(_KEY, F.when(valid, F.col(key)))
        .withColumn(_TIME, F.col(left_time))
        .withColumn(_DAY, F.when(valid, _day_number(_TIME)).otherwise(bucket))
    )
    events = (
        right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
        .select(F.col(key).alias(_KEY), F.col(right_time).alias(_TIME))
        .withColumn(_DAY, _day_number(_TIME))
    )

    same_day_frame = (
        Window.partitionBy(_KEY, _DAY)
        .orderBy(F.col(_TIME).desc(), F.col(_KIND).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = (
        rows.withColumn(_KIND, F.lit(0))
        .withColumn(_EVENT, no_event)
        .unionByName(
            events.withColumn(_KIND, F.lit(1)).withColumn(_EVENT, F.col(_TIME)), allowMissingColumns=True
        )
        .withColumn(_SAME_DAY, F.min(_EVENT).over(same_day_frame))
        .where(F.col(_KIND) == 0)
    )

    later_day_frame = (
        Window.partitionBy(_KEY)
        .orderBy(F.col(_DAY).desc(), F.col(_KIND).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    day_firsts = events.groupBy(_KEY, _DAY).agg(F.min(_TIME).alias(_EVENT)).withColumn(_KIND, F.lit(1))
    row_days = rows.select(_KEY, _DAY).distinct().withColumn(_KIND, F.lit(0)).withColumn(_EVENT, no_event)
    later_day = (
        row_days.unionByName(day_firsts)
        .withColumn(_LATER_DAY, F.min(_EVENT).over(later_day_frame))
        .where(F.col(_KIND) == 0)
        .select(_KEY, _DAY, _LATER_DAY)
    )

    helpers = [_KEY, _DAY, _TIME, _KIND, _EVENT, _SAME_DAY, _LATER_DAY]
    matched = same_day.join(later_day, [_KEY, _DAY], "left").withColumn(
        out, F.coalesce(F.col(_SAME_DAY), F.col(_LATER_DAY))
    )
    return matched.drop(*helpers)

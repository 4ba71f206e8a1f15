"""Set-top-box power-on statistics: day counts, rates and rate bands per box and per hotel.

Vocabulary: ``mac`` identifies a box, a launch is a power-on, ``customerId`` identifies a hotel.
A box's rate in a month is the share of the month's *observed* days (dates that appear in the
log at all) on which it powered on. Bands split rates into ``zero``, ``three`` (0, 0.3),
``six`` [0.3, 0.6) and ``one`` (>= 0.6).

Scale notes. Monthly box figures start from one day bitmap per box and month, reduced
map-side before the only shuffle, so a box that boots thousands of times a day costs no more
than one that boots once and the log is read once. Tables with one row per month are
broadcast: months are six digits, so such a table has at most 10^6 rows and in practice a few
dozen. The registry is never broadcast; it is joined by hash partitioning on ``mac``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.config import materialize
from logstats.functions.json import compact_json
from logstats.functions.time import month_of, play_time
from logstats.operators.ranking import global_rank
from logstats.sources.registry import normalize_mac, normalize_registry

BANDS = ("total", "zero", "three", "six", "one")


# --------------------------------------------------------------------------------------------
# Box-level figures
# --------------------------------------------------------------------------------------------

def with_month(launch: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``month``, the first six characters of the ``yyyyMMdd`` date."""
    return launch.withColumn("month", month_of(date))


def months_present(launch: DataFrame) -> DataFrame:
    """``month``: the months that have at least one launch."""
    return with_month(launch.select("date")).select("month").distinct()


def month_list(months: DataFrame) -> Column:
    """The sorted months of ``months`` as one array (a scalar subquery; at most 10^6 entries)."""
    return months.agg(F.sort_array(F.collect_set("month"))).scalar()


def daily_launch_counts(launch: DataFrame) -> DataFrame:
    """``date, launches``: launches per date, repeats counted; its row count is the observed days."""
    return launch.groupBy("date").agg(F.count("*").alias("launches"))


def day_masks(launch: DataFrame, *groups: str) -> DataFrame:
    """``mac, month, lo, hi``: the set of days each box was on in each month, as a bitmap; per value of ``groups`` too.

    Dates are ``yyyyMMdd`` (eight digits, as the launch layout guarantees), so within a month a
    date is fixed by its last two digits, 00 to 99: bit ``d`` of ``lo`` (d < 64) or bit
    ``d - 64`` of ``hi``. Bitmaps combine with ``bit_or`` map-side, so the log is reduced to one
    row per box and month before the only shuffle, and distinct dates are bit counts.

    The bitmaps are stored, so that months, rates and sums taken from them never read the log again.
    """
    rows = with_month(launch.select("mac", "date", *groups)).withColumn("_d", F.substring("date", 7, 2).cast("int"))
    return materialize(rows.groupBy("mac", "month", *groups).agg(
        F.bit_or(F.expr("if(_d < 64, shiftleft(1L, _d), 0L)")).alias("lo"),
        F.bit_or(F.expr("if(_d >= 64, shiftleft(1L, _d - 64), 0L)")).alias("hi"),
    ), "power_on_days")


def _days(lo: Column, hi: Column) -> Column:
    return (F.bit_count(lo) + F.bit_count(hi)).cast("bigint")


def device_month_rates(launch: DataFrame, per_month: bool = True) -> DataFrame:
    """``mac, month, powerOnDayNum, observedDays, powerOnRate`` for each box and month.

    ``powerOnDayNum`` counts the box's distinct dates in the month. With ``per_month`` the
    divisor is the month's observed days; otherwise it is all observed days of the input,
    so a box that is on every day of two months gets two rates that sum to about 1.
    The rate is rounded half-up to three decimals.

    Observed days are the union of the boxes' day bitmaps of a month, taken from the same stored
    bitmaps, so the raw log is scanned, parsed and shuffled once.
    """
    return _month_rates(day_masks(launch), per_month)


def _month_rates(masks: DataFrame, per_month: bool) -> DataFrame:
    per_box = masks.select("mac", "month", _days(F.col("lo"), F.col("hi")).alias("powerOnDayNum"))
    observed = masks.groupBy("month").agg(_days(F.bit_or("lo"), F.bit_or("hi")).alias("observedDays"))
    if per_month:
        joined = per_box.join(F.broadcast(observed), "month")
    else:
        joined = per_box.withColumn("observedDays", observed.select(F.sum("observedDays")).scalar())
    return joined.select(
        "mac", "month", "powerOnDayNum", "observedDays",
        F.round(F.col("powerOnDayNum") / F.col("observedDays"), 3).alias("powerOnRate"),
    )


def region_month_rates(launch: DataFrame) -> DataFrame:
    """``month, sp, region, boxes, mean_rate, stddev_rate``: how box power-on rates spread in each region.

    Every box counts once with its rate of the whole month, in each region where it was on.
    """
    seen = day_masks(launch, "sp", "region")
    boxes = seen.groupBy("mac", "month").agg(F.bit_or("lo").alias("lo"), F.bit_or("hi").alias("hi"))
    rates = _month_rates(boxes, per_month=True).select("month", "mac", "powerOnRate")
    return seen.join(rates, ["month", "mac"]).groupBy("month", "sp", "region").agg(
        F.count(F.lit(1)).alias("boxes"), F.round(F.avg("powerOnRate"), 6).alias("mean_rate"),
        F.round(F.stddev_pop("powerOnRate"), 6).alias("stddev_rate"))


def box_month_days(launch: DataFrame) -> DataFrame:
    """``mac, month, powerOnDayNum``: distinct power-on dates of each box in each month."""
    return day_masks(launch).select("mac", "month", _days(F.col("lo"), F.col("hi")).alias("powerOnDayNum"))


def launch_period_rates(launch: DataFrame, ordered: bool = True) -> DataFrame:
    """``device_period_rates`` for launches with ``yyyyMMdd`` dates, from the day bitmaps.

    A box's days over the period are the sum of its monthly bit counts, and the observed days
    the sum of the months' unions, so the log is scanned and shuffled once.
    """
    masks = day_masks(launch)
    per_box = masks.groupBy("mac").agg(F.sum(_days(F.col("lo"), F.col("hi"))).cast("bigint").alias("count"))
    observed = masks.groupBy("month").agg(_days(F.bit_or("lo"), F.bit_or("hi")).alias("d"))
    rates = per_box.withColumn("rate", F.col("count") / observed.select(F.sum("d")).scalar())
    return rates.orderBy(F.desc("count"), F.asc("mac")) if ordered else rates


def months_of(figures: DataFrame) -> DataFrame:
    """``month``: the distinct months of a frame of box-month figures (no rescan of the log)."""
    return figures.select("month").distinct()


def device_period_rates(launch: DataFrame, ordered: bool = True) -> DataFrame:
    """``mac, count, rate`` over the whole input: distinct dates per box and their unrounded
    share of all observed dates, most active first (ties by ``mac``)."""
    per_box = launch.groupBy("mac").agg(F.count_distinct("date").alias("count"))
    rates = per_box.withColumn(
        "rate", F.col("count") / launch.select(F.count_distinct("date")).scalar()
    )
    return rates.orderBy(F.desc("count"), F.asc("mac")) if ordered else rates


# --------------------------------------------------------------------------------------------
# Registry
# --------------------------------------------------------------------------------------------

def distinct_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with NULL counted as one more value when present."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def registry_totals(registry: DataFrame) -> DataFrame:
    """``devices, hotels``: distinct normalised box addresses and distinct hotels (NULL counts once)."""
    reg = normalize_registry(registry)
    return reg.agg(
        distinct_with_null(F.col("mac")).cast("bigint").alias("devices"),
        distinct_with_null(F.col("customerId")).cast("bigint").alias("hotels"),
    )


def registry_box_total(registry: DataFrame) -> Column:
    """Distinct normalised registry addresses (NULL counts once), as a scalar column."""
    return registry_totals(registry).select("devices").scalar()


def registry_hotel_total(registry: DataFrame) -> Column:
    """Distinct registry hotels (NULL counts once), as a scalar column."""
    return registry_totals(registry).select("hotels").scalar()


def devices_of_hotel(registry: DataFrame, customer_id: str | Column) -> DataFrame:
    """Registry rows of one hotel (exact match), duplicates kept, with normalised addresses."""
    value = customer_id if isinstance(customer_id, Column) else F.lit(customer_id)
    return normalize_registry(registry).where(F.col("customerId") == value)


def registry_rates(registry: DataFrame, period_rates: DataFrame) -> DataFrame:
    """Registry rows left-joined to box figures on the normalised address.

    Both addresses are kept: ``mac`` from the registry and ``rate_mac`` from the log; a row
    without a match keeps NULL figures. Rows without an address cannot match and skip the
    join, so they never gather in one shuffle partition.
    """
    rates = period_rates.select(F.col("mac").alias("rate_mac"), "count", "rate")
    reg = normalize_registry(registry)
    keyed = reg.where(F.col("mac").isNotNull())
    joined = keyed.join(rates, keyed["mac"] == rates["rate_mac"], "left")
    unkeyed = reg.where(F.col("mac").isNull()).select(
        "*", F.lit(None).cast("string").alias("rate_mac"), F.lit(None).cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("rate"),
    )
    return joined.unionByName(unkeyed)


def registry_activity(registry: DataFrame, month_rates: DataFrame, months: DataFrame) -> DataFrame:
    """Every registry row for every month, with its box's days (``count``) and rate, 0 when silent.

    The registry is paired with the month list by exploding a small array rather than by a
    cross join, then left-joined to the box-month figures on ``(mac, month)``; rows without an
    address skip the join.
    """
    reg = normalize_registry(registry).withColumn("month", F.explode(month_list(months)))
    figures = month_rates.select(
        "mac", "month", F.col("powerOnDayNum").alias("count"), F.col("powerOnRate").alias("rate")
    )
    keyed = reg.where(F.col("mac").isNotNull()).join(figures, ["mac", "month"], "left")
    unkeyed = reg.where(F.col("mac").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("double").alias("rate")
    )
    return keyed.unionByName(unkeyed).select(
        "month", "id", "customerId", "customerName", "mac", "status",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("rate", F.lit(0.0)).cast("double").alias("rate"),
    )


def hotel_daily_active_boxes(launch: DataFrame, registry: DataFrame) -> DataFrame:
    """``date, customerId, active_boxes, registered_boxes, active_share`` per hotel and date.

    A hotel's boxes are its distinct normalised registry addresses; a box listed under two
    hotels counts for both. Only dates with at least one active box of the hotel appear.
    Launches are reduced to distinct ``(mac, date)`` before the join, so a box that boots all
    day costs one row.
    """
    boxes = normalize_registry(registry).where(F.col("mac").isNotNull()).select("customerId", "mac").distinct()
    sizes = boxes.groupBy("customerId").agg(F.count("*").alias("registered_boxes"))
    on_days = launch.select("mac", "date").distinct()
    active = on_days.join(boxes, "mac").groupBy("date", "customerId").agg(F.count("*").alias("active_boxes"))
    return active.join(sizes, "customerId").select(
        "date", "customerId", "active_boxes", "registered_boxes",
        (F.col("active_boxes") / F.col("registered_boxes")).alias("active_share"),
    )


def hotel_silent_boxes(activity: DataFrame) -> DataFrame:
    """``month, customerId, boxes, silent, silent_share`` from registry activity rows.

    ``boxes`` counts the hotel's registry rows, ``silent`` those whose box never powered on in
    the month (including rows without an address); the share is NULL for an empty hotel.
    """
    return activity.groupBy("month", "customerId").agg(
        F.count("*").alias("boxes"), F.count_if(F.col("count") == 0).alias("silent")
    ).withColumn("silent_share", F.try_divide(F.col("silent").cast("double"), F.col("boxes")))


# --------------------------------------------------------------------------------------------
# Bands
# --------------------------------------------------------------------------------------------

def _band_counts(rate: Column) -> list[Column]:
    return [
        F.count_if(rate > 0).alias("active"),
        F.count_if((rate > 0) & (rate < 0.3)).alias("three"),
        F.count_if((rate >= 0.3) & (rate < 0.6)).alias("six"),
        F.count_if(rate >= 0.6).alias("one"),
    ]


def device_rate_bands(month_rates: DataFrame, registry: DataFrame) -> DataFrame:
    """``month, total, zero, three, six, one`` per month of box rates.

    ``total`` is the registry's distinct addresses; ``zero`` is ``total`` minus boxes with a
    positive rate, unregistered boxes included, so it can be negative.
    """
    counts = month_rates.groupBy("month").agg(*_band_counts(F.col("powerOnRate")))
    total = registry_box_total(registry)
    return counts.select(
        "month",
        total.alias("total"),
        (total - F.col("active")).alias("zero"),
        "three", "six", "one",
    )


def multi_month_rate_bands(month_rates: DataFrame, registry: DataFrame, per_month_base: bool = True) -> DataFrame:
    """One row of bands over box-months of several months.

    With ``per_month_base`` the base is ``total * monthnum`` box-months, so ``zero`` counts
    registered box-months without a positive rate; otherwise ``zero`` is ``total`` minus the
    active box-months. Percentages are taken against ``total * monthnum``, NULL when it is 0.
    """
    total = registry_box_total(registry)
    agg = month_rates.agg(F.count_distinct("month").alias("monthnum"), *_band_counts(F.col("powerOnRate")))
    base = total * F.col("monthnum")
    zero = (base if per_month_base else total) - F.col("active")
    out = agg.select(
        total.alias("total"), "monthnum", zero.alias("zero"), "three", "six", "one", base.alias("_base")
    )
    for band in ("zero", "three", "six", "one"):
        out = out.withColumn(f"pct_{band}", F.try_divide(F.col(band), F.col("_base")) * 100)
    return out.drop("_base")


def hotel_day_sums(registry: DataFrame, box_days: DataFrame) -> DataFrame:
    """``month, customerId, dayNum`` for hotels with at least one powered-on box in the month.

    Every registry row counts (a box listed twice counts twice); rows without a usable address
    never match and are dropped before the join instead of being shuffled.
    """
    reg = normalize_registry(registry).where(F.col("mac").isNotNull()).select("customerId", "mac")
    days = box_days.select("mac", "month", "powerOnDayNum")
    return (
        reg.join(days, "mac")
        .groupBy("month", "customerId")
        .agg(F.sum("powerOnDayNum").cast("bigint").alias("dayNum"))
    )


def hotel_sizes(registry: DataFrame) -> DataFrame:
    """``customerId, macNum``: registry rows per hotel, duplicates and NULL addresses included."""
    return registry.groupBy("customerId").agg(F.count("*").alias("macNum"))


def hotel_rate(day_num: Column, mac_num: Column, days: int = 30) -> Column:
    """``round(dayNum / macNum / days, 2)`` in double; the month length is fixed, so a rate can exceed 1."""
    return F.round(day_num.cast("double") / mac_num / F.lit(days), 2)


def hotel_month_rates(
    registry: DataFrame, box_days: DataFrame, months: DataFrame, days: int = 30
) -> DataFrame:
    """``month, customerId, macNum, dayNum, hotelMonthRate`` for every registry hotel and month.

    ``box_days`` holds ``mac, month, powerOnDayNum`` (``box_month_days`` or month rates).
    """
    sizes = hotel_sizes(registry).withColumn("month", F.explode(month_list(months)))
    sums = hotel_day_sums(registry, box_days)
    joined = sizes.join(sums, ["month", "customerId"], "left")
    day_num = F.coalesce(F.col("dayNum"), F.lit(0)).cast("bigint")
    return joined.select(
        "month", "customerId", F.col("macNum").cast("bigint").alias("macNum"), day_num.alias("dayNum"),
        hotel_rate(day_num, F.col("macNum"), days).alias("hotelMonthRate"),
    )


def hotel_rate_bands(
    registry: DataFrame, box_days: DataFrame, months: DataFrame, days: int = 30
) -> DataFrame:
    """``month, total, zero, three, six, one``: hotels per band in each month.

    Only hotels with activity are rated; every other registry hotel has rate 0 and lands in
    ``zero``, which is ``total`` minus the three positive bands.
    """
    active = hotel_day_sums(registry, box_days).join(hotel_sizes(registry), "customerId")
    rate = hotel_rate(F.col("dayNum"), F.col("macNum"), days)
    counts = active.groupBy("month").agg(
        F.count_if((rate > 0) & (rate < 0.3)).alias("three"),
        F.count_if((rate >= 0.3) & (rate < 0.6)).alias("six"),
        F.count_if(rate >= 0.6).alias("one"),
    )
    total = registry_hotel_total(registry)
    per_month = F.broadcast(months).join(counts, "month", "left").fillna(0, ["three", "six", "one"])
    return per_month.select(
        "month",
        total.alias("total"),
        (total - F.col("three") - F.col("six") - F.col("one")).alias("zero"),
        F.col("three").cast("bigint").alias("three"),
        F.col("six").cast("bigint").alias("six"),
        F.col("one").cast("bigint").alias("one"),
    )


def hotel_day_ranking(hotel_rates: DataFrame) -> DataFrame:
    """``month, customerId, dayNum, rank``: hotels by power-on days within each month.

    Ranks are 1-based by ``dayNum`` descending, ties by ``customerId``. A month holds every
    registry hotel, so the ranks are computed with a distributed sort rather than one window
    task per month.
    """
    rows = hotel_rates.select("month", "customerId", "dayNum")
    return global_rank(rows, [F.desc("dayNum"), F.asc("customerId")], "rank", partition_by=["month"])


def hotel_rates_with_names(hotel_rates: DataFrame, registry: DataFrame) -> DataFrame:
    """Hotel rates labelled with each distinct ``(customerId, customerName)`` of the registry."""
    names = registry.select("customerId", "customerName").distinct()
    return hotel_rates.join(names, "customerId").select(
        "month", "customerId", "customerName", "macNum", "dayNum", "hotelMonthRate"
    )


def band_summary(bands: DataFrame) -> Column:
    """Compact JSON of a bands row: ``{"total":…,"zero":…,"three":…,"six":…,"one":…}``."""
    return compact_json(**{b: F.col(b) for b in BANDS})


def band_shares(bands: DataFrame) -> DataFrame:
    """``month, ordinal, band, count, percentage``: one row per band of each bands row.

    The percentage is ``count / total * 100`` (NULL when ``total`` is 0); ordinals 0..4 follow
    the order total, zero, three, six, one.
    """
    entries = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(b).alias("band"), F.col(b).cast("bigint").alias("count"))
        for i, b in enumerate(BANDS)
    ])
    return bands.select("month", "total", F.inline(entries)).select(
        "month", "ordinal", "band", "count",
        (F.try_divide(F.col("count").cast("double"), F.col("total")) * 100).alias("percentage"),
    )


def rate_band(rate: Column) -> Column:
    """The band of a box rate; a missing rate is ``zero``."""
    return F.when(rate.isNull(), "zero").when(rate < 0.3, "three").when(rate < 0.6, "six").otherwise("one")


def band_changes(registry: DataFrame, rates: DataFrame, months: dict[str, str]) -> DataFrame:
    """``month, from_band, to_band, boxes``: how many registered boxes went from one band to another.

    ``months`` maps each month to report on to the earlier one that it is compared with. ``rates`` has ``mac, month, powerOnRate``. Boxes are the
    distinct registry addresses.
    """
    boxes = normalize_registry(registry).where(F.col("mac").isNotNull()).select("mac").distinct()
    rated = rates.where(F.col("month").isin([*months, *months.values()])).groupBy("mac").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "powerOnRate"))).alias("rates"))  # one entry for each month
    pairs = F.array(*(F.struct(F.lit(m).alias("month"), F.lit(b).alias("before")) for m, b in sorted(months.items())))
    pairs = pairs if months else F.array().cast("array<struct<month:string,before:string>>")
    rows = boxes.join(rated, "mac", "left").select("rates", F.inline(pairs))
    band = lambda month: rate_band(F.try_element_at("rates", F.col(month)))
    return rows.groupBy("month", band("before").alias("from_band"), band("month").alias("to_band")).agg(F.count("*").alias("boxes"))


def _boxes(registry: DataFrame) -> DataFrame:
    """Distinct ``customerId, mac`` of the registry; a box of two hotels counts in both."""
    return registry.select("customerId", normalize_mac().alias("mac")).where(F.col("mac").isNotNull()).distinct()


def hotel_service(registry: DataFrame, launch: DataFrame, play: DataFrame) -> DataFrame:
    """``month, customerId, boxes, powered_boxes, viewing_boxes, plays, watch_seconds`` for each hotel and month of either log.

    A play belongs to the month of its start, if that is a real time. Both logs are summed per box and month before they meet the registry.
    """
    started = F.when(play_time("startPlayTime").isNotNull(), F.concat(F.substring("startPlayTime", 1, 4), F.substring("startPlayTime", 6, 2)))
    powered = launch.select("mac", month_of("date").alias("month")).distinct().select("*", F.lit(1).alias("powered"), F.lit(0).alias("plays"), F.lit(0).alias("seconds"))
    viewed = play.select("mac", started.alias("month"), "playTimeLength").where(F.col("month").isNotNull()).groupBy("mac", "month").agg(
        F.lit(0).alias("powered"), F.count("*").alias("plays"), F.sum("playTimeLength").alias("seconds"))
    used = materialize(powered.unionByName(viewed).groupBy("mac", "month").agg(*(F.sum(c).alias(c) for c in ("powered", "plays", "seconds"))))
    months = used.select(F.collect_set("month")).scalar()
    boxes = _boxes(registry)
    sums = boxes.join(used, "mac").groupBy("customerId", "month").agg(
        F.sum("powered").alias("powered_boxes"), F.count_if(F.col("plays") > 0).alias("viewing_boxes"), F.sum("plays").alias("plays"),
        F.sum("seconds").alias("watch_seconds"))
    hotels = registry.select("customerId").distinct().join(boxes.groupBy("customerId").agg(F.count("*").alias("boxes")), "customerId", "left")
    rows = hotels.withColumn("month", F.explode(months)).join(sums, ["customerId", "month"], "left")
    counts = ("boxes", "powered_boxes", "viewing_boxes", "plays", "watch_seconds")
    return rows.select("month", "customerId", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))


def hotel_outages(registry: DataFrame, launch: DataFrame, days: int = 14, share: float = 0.5, min_boxes: int = 3) -> DataFrame:
    """``customerId, date, powered_boxes, usual_boxes`` of each day on which fewer than ``share`` of a hotel's usual boxes came on.

    ``usual_boxes`` is the median of the last ``days`` observed dates before; hotels with fewer than ``min_boxes`` are not judged. A date that the
    whole log lacks is not observed. A hotel has one row for each date, however many boxes it has.
    """
    came_on = materialize(launch.select("mac", "date").distinct())
    dates = came_on.select(F.collect_set("date")).scalar()
    boxes = _boxes(registry)
    counts = boxes.join(came_on, "mac").groupBy("customerId", "date").agg(F.count("*").alias("powered_boxes"))
    every = boxes.select("customerId").distinct().withColumn("date", F.explode(dates)).join(counts, ["customerId", "date"], "left")
    every = every.withColumn("powered_boxes", F.coalesce("powered_boxes", F.lit(0)).cast("bigint"))
    before = Window.partitionBy("customerId").orderBy("date").rowsBetween(-days, -1)
    judged = every.withColumn("before", F.array_sort(F.collect_list("powered_boxes").over(before))).where(F.size("before") == days)
    usual = (F.get("before", F.lit((days - 1) // 2)) + F.get("before", F.lit(days // 2))) / 2
    found = judged.select("customerId", "date", "powered_boxes", usual.alias("usual_boxes"))
    return found.where((F.col("usual_boxes") >= min_boxes) & (F.col("powered_boxes") < share * F.col("usual_boxes")))

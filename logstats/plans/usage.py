"""Power-on jobs: box and hotel rates, bands, reports, snapshots and publication.

Jobs read the tables of the data folder. The options ``launch``, ``registry`` and ``months`` (see ``PowerOnSource``) make them read
a text log, a stored log, a database or a snapshot instead, and report on certain months only.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Unpack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logstats.config import materialize, run_folder
from logstats.functions.json import compact_json
from logstats.functions.time import month_of
from logstats.operators import audit as A
from logstats.operators import usage as U
from logstats.plans import inputs
from logstats.plans.inputs import PowerOnSource
from logstats.sinks.files import store_parsed, write_band_report, write_parquet, write_partitions_replacing
from logstats.sinks.jdbc import jdbc_url, write_jdbc
from logstats.sinks.publish import KeyValueClient, apply_commands, hash_commands, value_commands
from logstats.sources.files import read_launch_parquet
from logstats.sources.delimited import LAUNCH, tag_delimited
from logstats.sources.launch_json import parse_launch_json, tag_launch_json
from logstats.sources.registry import normalize_registry
from logstats.sources.tables import read_table


# --------------------------------------------------------------------------------------------
# Ingest and storage
# --------------------------------------------------------------------------------------------

def launch_log_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed power-on rows; lines that do not fit the six-field layout go to a quarantine table.

    A line is valid with at least six ``\\x01`` fields (empty trailing fields count) and an
    eight-digit date in field six. Rejected lines keep their file, raw text and reason.
    """
    tagged = tag_delimited(read_table(spark, root, "launch_lines"), LAUNCH)
    return store_parsed(tagged, run_folder(spark, "launch_rows"), quarantine or run_folder(spark, "launch_quarantine"))


def launch_log_compaction(spark: SparkSession, root: str, target: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Rewrite the text power-on log as Parquet partitioned by month.

    Only the months present in the input are replaced, so reruns give identical data and other
    months stay. Returns the rows as read back, ``month`` as text.
    """
    rows = inputs.launch(spark, root, **source).drop("file").withColumn("month", month_of("date"))
    target = target or run_folder(spark, "launch_parquet")
    seen = Observation()
    write_partitions_replacing(rows.observe(seen, F.collect_set("month").alias("months")), target, ["month"])
    # Only the months of this input were rewritten; other months of the target are not returned.
    return read_launch_parquet(spark, target).where(F.col("month").isin(seen.get.get("months") or []))


def registry_snapshot(spark: SparkSession, root: str, target: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Snapshot the registry with normalised addresses; fails if the target already exists."""
    target = target or run_folder(spark, "registry_snapshot")
    write_parquet(normalize_registry(inputs.registry(spark, root, **source)), target, mode="errorifexists")
    return spark.read.parquet(target)


def launch_json_ingest(spark: SparkSession, root: str, run_date: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """``file, mac, date`` of JSON power-on lines; lines without a usable ``mac`` are quarantined.

    With ``run_date`` every line is dated by it, otherwise by the date in its file name.
    """
    tagged = tag_launch_json(read_table(spark, root, "launch_json"), run_date)
    return store_parsed(tagged, run_folder(spark, "launch_json_rows"), quarantine or run_folder(spark, "launch_json_quarantine"))


def registry_audit(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Registry entries that make the usage reports wrong: unusable addresses, boxes in several hotels, unregistered and misspelt boxes."""
    return A.registry_audit(inputs.registry(spark, root, **source), inputs.launch(spark, root, **source))


def monthly_usage_update(spark: SparkSession, root: str, store: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Add months to the stored box rates, and count the boxes that changed between usage bands since the month before.

    The months of the log (or those named in ``months``) replace what ``store`` holds of them; its other months stay. Each is compared with
    the latest earlier month of the store, so months can be added one by one or together. The first month has none and gives no rows.
    """
    store = store or run_folder(spark, "box_rates")
    rates = U.device_month_rates(inputs.launch(spark, root, **source))
    seen = Observation()
    write_partitions_replacing(rates.observe(seen, F.collect_set("month").alias("months")), store, ["month"])
    stored = spark.read.schema(rates.schema).parquet(store)
    held = [r.month for r in stored.select("month").distinct().collect()]  # a few months a year
    before = {m: max(h for h in held if h < m) for m in seen.get.get("months") or [] if min(held) < m}
    return materialize(U.band_changes(inputs.registry(spark, root, **source), stored, before), "band_changes")


# --------------------------------------------------------------------------------------------
# Box figures
# --------------------------------------------------------------------------------------------

def device_month_rates(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per box and month: distinct power-on days, the month's observed days and the rate."""
    return U.device_month_rates(inputs.launch(spark, root, **source), per_month=True)


def region_month_rates(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per operator and region, mean and spread of box power-on rates in each month, to compare regions."""
    return U.region_month_rates(inputs.launch(spark, root, **source))


def device_period_rates(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per box over the whole input: distinct days and the unrounded share of observed days."""
    return U.launch_period_rates(inputs.launch(spark, root, **source))


def daily_launch_counts(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Power-on events per date (the line's own date)."""
    return U.daily_launch_counts(inputs.launch(spark, root, **source))


def launch_region_daily_devices(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Distinct powered-on boxes and launches per date, operator and region.

    Launches are first counted per box within each group (shuffled on the box as well), then
    boxes and launches are summed per group, so a busy region's boxes are spread over tasks.
    """
    per_box = inputs.launch(spark, root, **source).groupBy("date", "sp", "region", "mac").agg(F.count("*").alias("n"))
    return per_box.groupBy("date", "sp", "region").agg(
        F.count("*").alias("devices"), F.sum("n").cast("bigint").alias("launches")
    )


def approx_monthly_active_devices(spark: SparkSession, root: str, lg_k: int = 14, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Approximate distinct boxes per month and region from mergeable HLL sketches.

    Small counts are exact (the sketch keeps individual hashes until it fills up); larger ones
    are within about 0.8% (one standard error) at ``lg_k = 14``. Sketches can be stored and
    merged across days.
    """
    rows = U.with_month(inputs.launch(spark, root, **source))
    return rows.groupBy("month", "region").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "mac"), lg_k))).cast("bigint").alias("active_devices")
    )


def device_day_rates_append(spark: SparkSession, root: str, url: str | None = None,
                            table: str = "mac_power_on",
                            **source: Unpack[PowerOnSource]) -> DataFrame:
    """Append each box's monthly days and rate to the ``mac_power_on`` table.

    Returns exactly the rows appended. A rerun appends them again (the table has no key).
    """
    rates = materialize(U.device_month_rates(inputs.launch(spark, root, **source), per_month=True).select(
        "mac", "powerOnDayNum", "powerOnRate", "month"
    ))
    props: dict[str, str] = {}
    if url is None:
        url, props = jdbc_url(spark, "device_day_rates")
    write_jdbc(rates, url, table, mode="append", properties=props,
               column_types="mac VARCHAR(256), month VARCHAR(16)")
    return rates


def multi_month_device_rates(spark: SparkSession, root: str, target: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per box and month, days over all observed days of the input, saved as Parquet (overwrite)."""
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=False).select(
        "mac", "powerOnDayNum", "powerOnRate", "month"
    )
    target = target or run_folder(spark, "multi_month_rates")
    write_parquet(rates, target, mode="overwrite")
    return spark.read.parquet(target)


def _json_period_rates(rows: DataFrame) -> DataFrame:
    """Box day counts and rates from dated JSON rows, parsing the JSON log once.

    Parsing JSON is the costly step, so the distinct ``(mac, date)`` pairs (far fewer than the
    lines) are stored once and both the per-box counts and the observed days read them.
    """
    pairs = materialize(rows.select("mac", "date").distinct(), "launch_json_days")
    return U.device_period_rates(pairs, ordered=False)


def launch_json_device_rates(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Box day counts and rates from JSON lines all dated by one run date (so each rate is 1)."""
    import datetime as dt

    day = run_date or dt.date.today().strftime("%Y%m%d")
    return _json_period_rates(parse_launch_json(read_table(spark, root, "launch_json"), day).rows)


def launch_json_by_file_rates(spark: SparkSession, root: str) -> DataFrame:
    """Box day counts and unrounded rates from JSON lines dated by their file names."""
    return _json_period_rates(parse_launch_json(read_table(spark, root, "launch_json")).rows)


# --------------------------------------------------------------------------------------------
# Registry
# --------------------------------------------------------------------------------------------

def registry_totals(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Distinct registered boxes (normalised address) and distinct hotels."""
    return U.registry_totals(inputs.registry(spark, root, **source))


def largest_hotel(registry: DataFrame):
    """The hotel with the most registry rows (ties: smallest id), as a scalar column."""
    return (
        registry.groupBy("customerId").count()
        .orderBy(F.desc("count"), F.asc("customerId")).limit(1).select("customerId").scalar()
    )


def devices_of_hotel(spark: SparkSession, root: str, customer_id: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Registry rows of one hotel with normalised addresses (default: the largest hotel)."""
    reg = inputs.registry(spark, root, **source)
    return U.devices_of_hotel(reg, customer_id if customer_id is not None else largest_hotel(reg))


def registry_range_read(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None,
                        partitions: int | None = None,
                        **source: Unpack[PowerOnSource]) -> DataFrame:
    """Registry rows whose numeric id lies in ``[lo, hi]`` (both ends included; None leaves an end open).

    ``partitions`` sets how many partitions the rows are dealt into by id.

    The Parquet snapshot is scanned in parallel file splits; for the live database view use
    ``logstats.sources.registry.read_jdbc_range``, which splits the id range over a chosen
    number of queries. Ids that are not all digits are excluded.
    """
    reg = inputs.registry(spark, root, **source).select("id", "customerId", "mac")
    num = F.when(F.col("id").rlike(r"^[0-9]+\z"), F.col("id").try_cast("decimal(38,0)"))
    in_range = reg.where(num.isNotNull())
    if lo is not None:
        in_range = in_range.where(num >= F.lit(str(lo)).cast("decimal(38,0)"))
    if hi is not None:
        in_range = in_range.where(num <= F.lit(str(hi)).cast("decimal(38,0)"))
    return in_range.repartition(partitions, "id") if partitions else in_range


def registry_rate_listing(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Registry rows left-joined to each box's figures over the whole period."""
    period = U.launch_period_rates(inputs.launch(spark, root, **source), ordered=False)
    return U.registry_rates(inputs.registry(spark, root, **source), period)


def registry_activity(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Every registry row in every month with its box's days and rate, 0 for silent boxes."""
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=True)
    return U.registry_activity(inputs.registry(spark, root, **source), rates, U.months_of(rates))


def hotel_daily_active_boxes(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per hotel and date: registered boxes that powered on, out of the hotel's boxes."""
    return U.hotel_daily_active_boxes(inputs.launch(spark, root, **source), inputs.registry(spark, root, **source))


def hotel_silent_boxes(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per hotel and month: registered boxes and how many never powered on, for device checks."""
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=True)
    return U.hotel_silent_boxes(U.registry_activity(inputs.registry(spark, root, **source), rates, U.months_of(rates)))


# --------------------------------------------------------------------------------------------
# Bands, reports and publication
# --------------------------------------------------------------------------------------------

def _device_bands(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=True)
    return U.device_rate_bands(rates, inputs.registry(spark, root, **source))


def _hotel_inputs(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> tuple[DataFrame, DataFrame, DataFrame]:
    box_days = U.box_month_days(inputs.launch(spark, root, **source))
    return inputs.registry(spark, root, **source), box_days, U.months_of(box_days)


def device_rate_bands(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per month: registered boxes and boxes per power-on band."""
    return _device_bands(spark, root, **source)


def hotel_month_rates(spark: SparkSession, root: str, days: int = 30, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per hotel and month: registry rows, summed power-on days and the hotel rate."""
    return U.hotel_month_rates(*_hotel_inputs(spark, root, **source), days=days)


def hotel_rate_bands(spark: SparkSession, root: str, days: int = 30, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per month: registry hotels and hotels per power-on band."""
    return U.hotel_rate_bands(*_hotel_inputs(spark, root, **source), days=days)


def hotel_day_ranking(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Hotels ranked by total power-on days within each month."""
    return U.hotel_day_ranking(U.hotel_month_rates(*_hotel_inputs(spark, root, **source)))


def hotel_rates_with_names(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Hotel monthly rates labelled with each way the hotel's name is written."""
    reg, rates, months = _hotel_inputs(spark, root, **source)
    return U.hotel_rates_with_names(U.hotel_month_rates(reg, rates, months), reg)


def _publish(commands: DataFrame, spark: SparkSession, job: str,
             client_factory: Callable[[], KeyValueClient] | None, outbox: str | None) -> None:
    if client_factory is None and outbox is None:
        outbox = run_folder(spark, job)
    apply_commands(commands, client_factory, outbox)


def _bands_report(bands: DataFrame) -> DataFrame:
    return materialize(bands.select("month", "total", "zero", "three", "six", "one",
                                    U.band_summary(bands).alias("summary")))


def device_power_on_report(spark: SparkSession, root: str,
                           client_factory: Callable[[], KeyValueClient] | None = None,
                           outbox: str | None = None,
                           **source: Unpack[PowerOnSource]) -> DataFrame:
    """Monthly box bands with a JSON summary, published to hash ``powerOnRate:mac`` by month."""
    report = _bands_report(_device_bands(spark, root, **source))
    _publish(hash_commands(report, "powerOnRate:mac", F.col("month"), F.col("summary")),
             spark, "device_power_on_outbox", client_factory, outbox)
    return report


def hotel_power_on_report(spark: SparkSession, root: str,
                          client_factory: Callable[[], KeyValueClient] | None = None,
                          outbox: str | None = None,
                          **source: Unpack[PowerOnSource]) -> DataFrame:
    """Monthly hotel bands with a JSON summary, published to hash ``powerOnRate:hotel`` by month."""
    report = _bands_report(U.hotel_rate_bands(*_hotel_inputs(spark, root, **source)))
    _publish(hash_commands(report, "powerOnRate:hotel", F.col("month"), F.col("summary")),
             spark, "hotel_power_on_outbox", client_factory, outbox)
    return report


def multi_month_rate_bands(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Bands of box-months, each month's rate against that month's own observed days."""
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=True)
    return U.multi_month_rate_bands(rates, inputs.registry(spark, root, **source), per_month_base=True)


def multi_month_band_publish(spark: SparkSession, root: str,
                             client_factory: Callable[[], KeyValueClient] | None = None,
                             outbox: str | None = None,
                             **source: Unpack[PowerOnSource]) -> DataFrame:
    """Bands of box-months rated against all observed days, published under the first month.

    The summary goes to string key ``powerOnRate:mac:<period>`` with keys ``total``,
    ``monthnum``, ``0``, ``0-3``, ``3-6`` and ``6-1``.
    """
    rates = U.device_month_rates(inputs.launch(spark, root, **source), per_month=False)
    bands = U.multi_month_rate_bands(rates, inputs.registry(spark, root, **source), per_month_base=False)
    period = rates.agg(F.min("month")).scalar()
    out = bands.select(
        period.alias("period"), "total", "monthnum", "zero",
        F.col("three").alias("b03"), F.col("six").alias("b36"), F.col("one").alias("b61"),
    )
    out = out.withColumn("summary", compact_json(**{
        "total": F.col("total"), "monthnum": F.col("monthnum"), "0": F.col("zero"),
        "0-3": F.col("b03"), "3-6": F.col("b36"), "6-1": F.col("b61"),
    }))
    out = materialize(out)
    _publish(value_commands(out, F.concat(F.lit("powerOnRate:mac:"), F.col("period")), F.col("summary")),
             spark, "multi_month_outbox", client_factory, outbox)
    return out


def device_band_report(spark: SparkSession, root: str, target: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per month: registered boxes, then count and percentage per band; also a text report."""
    shares = materialize(U.band_shares(_device_bands(spark, root, **source)))
    write_band_report(shares, target or run_folder(spark, "device_band_report"), unit="boxes")
    return shares


def hotel_band_report(spark: SparkSession, root: str, target: str | None = None, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per month: hotels, then count and percentage per band; also a text report."""
    shares = materialize(U.band_shares(U.hotel_rate_bands(*_hotel_inputs(spark, root, **source))))
    write_band_report(shares, target or run_folder(spark, "hotel_band_report"), unit="hotels")
    return shares


def hotel_service_report(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Per hotel and month, how many registered boxes were switched on, how many played video, and for how long."""
    return U.hotel_service(inputs.registry(spark, root, **source), inputs.launch(spark, root, **source), inputs.play(spark, root))


def hotel_outages(spark: SparkSession, root: str, days: int = 14, share: float = 0.5, min_boxes: int = 3, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Days on which far fewer of a hotel's boxes came on than is usual there, a sign of a power or network failure."""
    return U.hotel_outages(inputs.registry(spark, root, **source), inputs.launch(spark, root, **source), days, share, min_boxes)

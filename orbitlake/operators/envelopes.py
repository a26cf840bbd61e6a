"""Operators on topic records and API responses.

Topic records carry the Kafka record columns (``offset``, ``timestamp``,
``value`` ...). Every operator here is a narrow projection or a grouping with
map-side partial aggregation, so none needs the whole topic in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions import envelope as env
from orbitlake.functions import geo
from orbitlake.functions.timecols import checked_epoch, epoch_fraction_of


def with_parsed(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_env``, the envelope in the value; NULL when that is not a JSON object."""
    return records.withColumn("_env", env.parse_envelope(env.decode_value(value_col)))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per record: whether it is a JSON object, its header and fix count."""
    e = F.col("_env")
    positions = e.getField("positions")
    info = e.getField("info")
    return with_parsed(records).select(
        "offset",
        F.col("timestamp").alias("broker_time"),
        e.isNotNull().alias("parsed"),
        info.getField("satname").alias("satname"),
        info.getField("satid").alias("satid"),
        info.getField("transactionscount").alias("transactionscount"),
        F.when(positions.isNotNull(), F.size(positions)).alias("n_positions"),
    )


def _fix_columns(fix: Column) -> list[Column]:
    return [
        fix.getField("satlatitude").alias("satlatitude"),
        fix.getField("satlongitude").alias("satlongitude"),
        fix.getField("sataltitude").alias("sataltitude"),
        checked_epoch(fix.getField("timestamp")).alias("timestamp"),
        fix.getField("eclipsed").alias("eclipsed"),
    ]


def flatten_parsed(parsed: DataFrame, id_cols: list[str]) -> DataFrame:
    """Explode ``_env.positions`` into one row per element, copying the header.

    A NULL or empty array yields no rows; a NULL element yields one row of
    NULL fix fields. Timestamps outside years 1 to 9999 become NULL.
    """
    e = F.col("_env")
    exploded = parsed.select(
        *id_cols,
        e.getField("info").getField("satname").alias("satname"),
        e.getField("info").getField("satid").alias("satid"),
        # Spark would parse once more to skip empty arrays before a plain posexplode.
        F.posexplode_outer(e.getField("positions")).alias("pos", "_fix"),
    ).where(F.col("pos").isNotNull())
    return exploded.select(*id_cols, "pos", "satname", "satid", *_fix_columns(F.col("_fix")))


def flatten_positions(records: DataFrame) -> DataFrame:
    """One flat row per position fix of every record, keyed (offset, pos)."""
    return flatten_parsed(with_parsed(records), ["offset"]).select(*schemas.FLAT_FIX_COLUMNS)


def flatten_sound(records: DataFrame) -> DataFrame:
    """The flat fixes of the records without a defect, parsing each record once."""
    sound = env.once(env.parse_envelope(env.decode_value("value")), lambda e: F.when(_first_defect(e).isNull(), e))
    return flatten_parsed(records.withColumn("_env", sound), ["offset"]).select(*schemas.FLAT_FIX_COLUMNS)


def flatten_with_broker_time(records: DataFrame) -> DataFrame:
    """Flat fixes that also keep the record's broker timestamp as ``broker_time``."""
    parsed = with_parsed(records).withColumn("broker_time", F.col("timestamp"))
    return flatten_parsed(parsed, ["offset", "broker_time"])


def with_satellite_and_time(fixes: DataFrame) -> DataFrame:
    """The flat fixes that have both.

    Spark moves a plain filter on ``satid`` below the parser, which then parses every record twice.
    """
    time = F.col("timestamp")
    return fixes.where(F.when(F.col("satid").isNotNull(), time) == time)


def _bad_number(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def defect_reason(text: Column) -> Column:
    """The first defect of a record's text, or NULL when it has none."""
    return env.once(env.parse_envelope(text), _first_defect)


def _first_defect(e: Column) -> Column:
    positions = e.getField("positions")
    info = e.getField("info")
    bad_fix = F.exists(positions, lambda p: (
        p.isNull()
        | _bad_number(p.getField("satlatitude"))
        | _bad_number(p.getField("satlongitude"))
        | _bad_number(p.getField("sataltitude"))
        | checked_epoch(p.getField("timestamp")).isNull()))
    return (F.when(e.isNull(), F.lit("not_json"))
            .when(positions.isNull() | (F.size(positions) == 0), F.lit("no_positions"))
            .when(info.isNull(), F.lit("no_header"))
            .when(info.getField("satid").isNull() | info.getField("satname").isNull(),
                  F.lit("bad_header"))
            .when(bad_fix, F.lit("bad_fix")))


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records with a defect, each with its first reason and its text."""
    text = env.decode_value("value")
    tagged = records.select("offset", defect_reason(text).alias("reason"), text.alias("value"))
    return tagged.where(F.col("reason").isNotNull())


def fix_validation(fixes: DataFrame) -> DataFrame:
    """Mark each flat fix valid, or rejected with the first rule it breaks."""
    lat, lon, alt = F.col("satlatitude"), F.col("satlongitude"), F.col("sataltitude")
    reason = (F.when(F.col("satid").isNull(), F.lit("null_satid"))
              .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
              .when(lat.isNull() | lon.isNull() | alt.isNull(), F.lit("null_coordinate"))
              .when(F.isnan(lat) | F.isnan(lon) | F.isnan(alt), F.lit("nan_coordinate"))
              .when((lat < -90) | (lat > 90), F.lit("latitude_range"))
              .when((lon < -180) | (lon > 180), F.lit("longitude_range")))
    return fixes.select("offset", "pos", reason.isNull().alias("valid"), reason.alias("reason"))


def usable_payloads(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is a non-empty JSON object."""
    keys = responses.where(F.col("status") == 200).withColumn("_keys", env.object_keys("body"))
    return keys.where(F.size("_keys") > 0).select(
        "request_id", "requested_at", "satid", F.array_contains("_keys", "positions").alias("has_positions"), "body")


def publishable_messages(responses: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 messages for every usable response, named by request."""
    usable = usable_payloads(responses)
    return usable.select("request_id", "requested_at",
                         F.lit(None).cast("binary").alias("key"),
                         F.encode(F.col("body"), "UTF-8").alias("value"))


def response_fixes(responses: DataFrame) -> DataFrame:
    """Flat fixes of successful responses, parsed as topic records are."""
    ok = responses.where(F.col("status") == 200)
    parsed = with_parsed(ok, "body")
    flat = flatten_parsed(parsed, ["request_id", "requested_at"])
    return flat.select("request_id", "pos", "requested_at", "satname", "satid", "satlatitude",
                       "satlongitude", "sataltitude", "timestamp", "eclipsed")


def encode_envelopes(records: DataFrame) -> DataFrame:
    """Re-serialise every parsed record as JSON with explicit nulls."""
    e = F.col("_env")
    return with_parsed(records).where(e.isNotNull()).select("offset", env.encode_envelope(e).alias("value_out"))


def envelope_report(records: DataFrame) -> DataFrame:
    """Ground distance, elapsed time and speed between the first two fixes, and credits.

    Array order is used, not time order. Records with fewer than two
    elements, or a NULL first or second element, give no row.
    """
    e = F.col("_env")
    positions = e.getField("positions")
    first, second = F.get(positions, 0), F.get(positions, 1)
    parsed = with_parsed(records).where(
        (F.size(positions) >= 2) & first.isNotNull() & second.isNotNull())
    distance = geo.ground_distance_km(first.getField("satlatitude"), first.getField("satlongitude"),
                                      second.getField("satlatitude"),
                                      second.getField("satlongitude"))
    elapsed = (checked_epoch(second.getField("timestamp"))
               - checked_epoch(first.getField("timestamp")))
    return parsed.select(
        "offset",
        e.getField("info").getField("satid").alias("satid"),
        e.getField("info").getField("satname").alias("satname"),
        distance.alias("distance_km"),
        elapsed.alias("elapsed_s"),
        geo.ground_speed(distance, elapsed).alias("ground_speed_km_s"),
        env.remaining_credits(e.getField("info").getField("transactionscount"))
        .alias("remaining_credits"),
    )


def credits_by_day(envelopes: DataFrame) -> DataFrame:
    """Daily quota use from parsed envelopes: highest count and lowest remaining credits."""
    tc = F.col("transactionscount")
    return (envelopes.where(tc.isNotNull())
            .groupBy(F.to_date("broker_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.max(tc).alias("max_transactions"),
                 F.count_if(tc >= env.DAILY_QUOTA).alias("over_quota"))
            .select("day", "envelopes", "max_transactions",
                    env.remaining_credits("max_transactions").alias("min_remaining"),
                    "over_quota"))


def message_dedup(records: DataFrame) -> DataFrame:
    """One row per distinct message value: its earliest record and the copy count.

    A heavily repeated value is combined map-side before the shuffle, so its
    copies never meet in one task.
    """
    first = F.min(F.struct(F.col("offset"), F.col("timestamp"))).alias("_first")
    grouped = records.groupBy("value").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("_first.offset").alias("offset"),
                          F.col("_first.timestamp").alias("timestamp"), "copies", "value")


def nearest_rank(value: str, q: float) -> Column:
    """Nearest-rank percentile: the smallest value with a share ``q`` at or below it."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{value}`)")


def ingest_latency(fixes_with_broker_time: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Delivery delay per broker hour, from each record's newest fix to its arrival."""
    per_record = (fixes_with_broker_time.where(F.col("timestamp").isNotNull())
                  .groupBy("offset", "broker_time")
                  .agg(F.max("timestamp").alias("_newest")))
    delay = epoch_fraction_of(F.col("broker_time")) - F.col("_newest").cast("double")
    with_delay = per_record.select(F.date_trunc("hour", "broker_time").alias("hour"),
                                   delay.alias("delay_s"))
    return with_delay.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        nearest_rank("delay_s", 0.5).alias("p50_delay_s"),
        nearest_rank("delay_s", 0.99).alias("p99_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > late_after_s).alias("late_records"),
    )

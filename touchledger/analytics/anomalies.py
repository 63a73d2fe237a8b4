"""Anomaly detection for stored rows that pass validation but may distort attribution or ROI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, struct, unix_date, when

from touchledger.functions.metrics import count_sum, is_trackable, money_sum
from touchledger.functions.text import normalise_text
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY, EVENT_FIELDS

SPIKE_FACTOR = 5.0

_BASELINE_WINDOW_DAYS = 28
_MIN_BASELINE_DAYS = 7


def count_duplicate_events(events: DataFrame) -> DataFrame:
    """Count extra copies of events that differ only in ID and sum their revenue, by date and type."""
    grouped_events = events.where(is_trackable()).groupBy(*EVENT_FIELDS[1:])
    duplicate_counts = grouped_events.agg(
        (count("*") - 1).alias("surplus"), F.sum("revenue").alias("booked")
    )
    return (
        duplicate_counts.where(col("surplus") > 0)
        .groupBy(col("event_ts").cast("date").alias("date"), "event_type")
        .agg(
            F.sum("surplus").alias("surplus_events"),
            money_sum(col("booked") - col("revenue")).alias("surplus_revenue"),
        )
    )


def find_spelling_variants(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Find UTM variants that match a ``usual_spelling`` once normalised, with their events and cost.

    The canonical spelling has the most events. Ties go to the highest cost, then the greatest string.
    """
    channels = (
        union_by_name(events.select(*CHANNEL_KEY, lit(1).alias("events")), spend)
        .groupBy(*CHANNEL_KEY)
        .agg(F.sum("events").alias("events"), F.sum("cost").alias("cost"))
    )
    spellings = checkpoint(
        channels.unpivot(["events", "cost"], list(CHANNEL_KEY), "field", "spelling")
        .dropna(subset=["spelling"])
        .groupBy("field", "spelling")
        .agg(count_sum("events").alias("events"), money_sum("cost").alias("cost"))
        .withColumn("meaning", normalise_text(col("spelling")))
    )
    most_frequent = F.max(struct("events", "cost", "spelling"))["spelling"]
    canonical_spellings = spellings.groupBy("field", "meaning").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        spellings.join(as_lookup(canonical_spellings), ["field", "meaning"])
        .where(col("spelling") != col("usual_spelling"))
        .select("field", "spelling", "usual_spelling", "events", "cost")
    )


def detect_spend_spikes(spend: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find days when a channel's spend exceeds ``factor`` times its baseline, ``usual_cost``.

    The baseline is the median over days with spend in the previous 28 days; at least seven are required.
    """
    daily_spend = (
        spend.dropna(subset=DAILY_CHANNEL_KEY)
        .groupBy(*DAILY_CHANNEL_KEY)
        .agg(money_sum("cost").alias("cost"))
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy(unix_date("date"))
    baseline_window = channel_window.rangeBetween(-_BASELINE_WINDOW_DAYS, -1)
    # Compare in whole cents to avoid floating-point error at the threshold.
    cost_cents = (col("cost") * 100).cast("double")
    baseline_cents = col("usual_cents")
    median = percentile(cost_cents, 0.5).over(baseline_window)
    has_baseline = count("*").over(baseline_window) >= _MIN_BASELINE_DAYS
    return (
        daily_spend.withColumn("usual_cents", when(has_baseline, median))
        .where((baseline_cents > 0) & (cost_cents > factor * baseline_cents))
        .select(
            *DAILY_CHANNEL_KEY,
            "cost",
            (baseline_cents / 100).alias("usual_cost"),
            (cost_cents / baseline_cents).alias("factor")
        )
    )

"""Named queries over a folder of chat tables.

Each function takes a session and the folder holding the tables
(``chat_messages.parquet``, ``bucketed_messages.parquet``, ...) and returns
the query's result as a DataFrame.  Jobs that write (migration, archiving,
expiry, cleaning) run against a working copy of the target placed under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import DEFAULT_AS_OF
from chatlens.operators import answers, approx, buckets, history, keys, labels, lifecycle, profile, search, text, topics, trends
from chatlens.operators import classifier
from chatlens.plans import archive as archive_jobs
from chatlens.plans import compact, cutover, erase, nightly, repair, restore
from chatlens.plans import migrate as migrate_jobs
from chatlens.plans.report import profile_report as build_profile_report
from chatlens.plans.report import write_profile_report
from chatlens.session import configure, scratch_path

from chatlens.sources.schemas import CHAT_MESSAGES
from chatlens.sources.sinks import create_tables, read_archive, read_bucketed, write_archive, write_bucketed
from chatlens.sources.tables import load_stopwords, read_table

log = logging.getLogger(__name__)


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, name)


def _working_target(spark: SparkSession, base: str) -> str:
    """A writable copy of the bucketed target table, partitioned by bucket."""
    path = scratch_path(spark, "bucketed_messages")
    write_bucketed(_read(spark, base, "bucketed_messages"), path, mode="default", overwrite="static")
    return path


def _working_archive(spark: SparkSession, base: str) -> str:
    """A writable copy of the cold archive, partitioned by year and month."""
    path = scratch_path(spark, "cold_archive")
    write_archive(_read(spark, base, "cold_archive"), path)
    return path


# Profiling of the raw export and the target table.

def row_count(spark, base):
    """Rows of the raw export, repeats included."""
    return profile.row_count(_read(spark, base, "chat_messages"))


def null_profile(spark, base):
    """Type and NULL count of every raw-export column that has NULLs, in one pass."""
    return profile.null_profile(_read(spark, base, "chat_messages"))


def time_range(spark, base):
    """Earliest and latest event time of the raw export."""
    return profile.time_range(_read(spark, base, "chat_messages"))


def room_counts(spark, base):
    """Rows per room of the raw export."""
    return profile.room_counts(_read(spark, base, "chat_messages"))


def top_rooms(spark, base):
    """The ten busiest rooms of the raw export, ranked."""
    return profile.top_rooms(_read(spark, base, "chat_messages"))


def top_users(spark, base):
    """The fifteen most active authors of the target table, ranked (NULL author last on ties)."""
    return profile.top_users(_read(spark, base, "bucketed_messages"))


def device_share(spark, base):
    """Rows and percentage per device in the target table."""
    return profile.device_share(_read(spark, base, "bucketed_messages"))


def hourly_histogram(spark, base):
    """Target rows per UTC hour of day, always 24 rows."""
    return profile.hourly_histogram(_read(spark, base, "bucketed_messages"))


def msg_type_counts(spark, base):
    """Target rows per message type as stored."""
    return profile.msg_type_counts(_read(spark, base, "bucketed_messages"))


def room_bucket_counts(spark, base):
    """Rows per month bucket of the hot room in the target table."""
    return profile.room_bucket_counts(_read(spark, base, "bucketed_messages"))


def edited_ratio(spark, base):
    """Edited and unedited rows of the raw export with their shares."""
    return profile.edited_ratio(_read(spark, base, "chat_messages"))


def distinct_counts(spark, base):
    """Distinct rooms of the target, and distinct buckets of the hot room."""
    return profile.distinct_counts(_read(spark, base, "bucketed_messages"))


def dataset_summary(spark, base):
    """Long summary of the target: totals, largest room, devices, types, buckets, top users."""
    return profile.dataset_summary(_read(spark, base, "bucketed_messages"))


def hot_partitions(spark, base):
    """Share of raw-export rows per room, flagging the largest room(s) as hot."""
    return profile.hot_partitions(_read(spark, base, "chat_messages"))


def bucketing_effect(spark, base):
    """Partition count and largest partition by room, then by (room, month bucket)."""
    return profile.bucketing_effect(_read(spark, base, "bucketed_messages"))


def profile_report(spark, base):
    """All profiling charts as one long table, written one folder per chart."""
    report = build_profile_report(_read(spark, base, "bucketed_messages"), _read(spark, base, "chat_messages"))
    path = scratch_path(spark, "profile_report")
    write_profile_report(report, path)
    return spark.read.parquet(path).select("chart", "key", "cnt", "pct")


def daily_message_counts(spark, base):
    """Per UTC day: rows, active rooms and active authors of the target."""
    return profile.daily_message_counts(_read(spark, base, "bucketed_messages"))


def room_month_activity(spark, base):
    """Per (room, bucket): rows, authors, time span and edited rows."""
    return profile.room_month_activity(_read(spark, base, "bucketed_messages"))


def user_activity(spark, base):
    """Per author: rows, rooms, active period and most used device."""
    return profile.user_activity(_read(spark, base, "bucketed_messages"))


def user_cohorts(spark, base):
    """Monthly retention: authors first seen in a month and their activity in later months."""
    return profile.user_cohorts(_read(spark, base, "bucketed_messages"))


def hour_device_matrix(spark, base):
    """Target rows per (UTC hour, device)."""
    return profile.hour_device_matrix(_read(spark, base, "bucketed_messages"))


def room_peak_hour(spark, base):
    """Busiest UTC hour of each room and its share of the room."""
    return profile.room_peak_hour(_read(spark, base, "bucketed_messages"))


def edit_rate_by_device(spark, base):
    """Per device: rows, edited, unknown and the edit rate among known rows."""
    return profile.edit_rate_by_device(_read(spark, base, "bucketed_messages"))


def message_length_stats(spark, base):
    """Per message type: rows, blank rows, mean and longest content in code points."""
    return profile.message_length_stats(_read(spark, base, "bucketed_messages"))


def top_room_share_by_month(spark, base):
    """Per month bucket: the busiest room and its share."""
    return profile.top_room_share_by_month(_read(spark, base, "bucketed_messages"))


def duplicate_report(spark, base):
    """Repeated rows and keys stored in several versions in the raw export."""
    return profile.duplicate_report(_read(spark, base, "chat_messages"))


# Estimates and samples.

def approx_distinct_users_by_room(spark, base):
    """HyperLogLog estimate of distinct authors per room."""
    return approx.approx_distinct_users_by_room(_read(spark, base, "bucketed_messages"))


def approx_length_quantiles(spark, base):
    """Approximate median, p90 and p99 content length per message type."""
    return approx.approx_length_quantiles(_read(spark, base, "bucketed_messages"))


def approx_top_rooms(spark, base):
    """Heavy-hitter rooms of the raw export from a fixed-size frequent-items sketch."""
    return approx.approx_top_rooms(_read(spark, base, "chat_messages"))


def sample_messages_per_room(spark, base):
    """Up to 20 target rows per room, drawn uniformly with a fixed seed."""
    return approx.sample_messages_per_room(_read(spark, base, "bucketed_messages"))


def adaptive_bucket_plan(spark, base):
    """Per room, the coarsest of month, day or hour buckets keeping partitions under 100 rows."""
    return buckets.adaptive_bucket_plan(_read(spark, base, "bucketed_messages"))


def partition_size_report(spark, base):
    """Per (room, bucket): rows, shares and whether the partition exceeds a row limit."""
    return buckets.partition_size_report(_read(spark, base, "bucketed_messages"))


def forecast_room_growth(spark, base):
    """Messages expected per room in December 2026, from the six months before, and those it got."""
    return buckets.forecast_room_growth(_read(spark, base, "chat_messages"))


# Labels and the sentiment classifier.

def consolidate_labels(spark, base):
    """One majority sentiment label per labelled message."""
    return labels.consolidate_labels(_read(spark, base, "sentiment_labels"))


def annotator_agreement(spark, base):
    """Per annotator: labels on shared messages and how often another annotator agrees."""
    return labels.annotator_agreement(_read(spark, base, "sentiment_labels"))


def label_disagreements(spark, base):
    """Messages whose annotators disagree, with the majority label and the lexicon's verdict."""
    return labels.label_disagreements(_read(spark, base, "sentiment_labels"), _read(spark, base, "chat_messages"),
                                      _read(spark, base, "stopwords"), _read(spark, base, "sentiment_terms"))


def train_sentiment_classifier(spark, base):
    """Train the sentiment classifier, save it, and return held-out predictions."""
    preds, _ = classifier.train_and_evaluate(
        _read(spark, base, "sentiment_labels"), _read(spark, base, "chat_messages"),
        model_path=scratch_path(spark, "sentiment_model"))
    return preds


def predict_message_sentiment(spark, base):
    """Predicted sentiment of every target row from a classifier trained on all labels."""
    examples = classifier.labelled_examples(_read(spark, base, "sentiment_labels"),
                                            _read(spark, base, "chat_messages"))
    model = classifier.fit_classifier(examples)
    return classifier.score_messages(model, _read(spark, base, "bucketed_messages"))


# Room history reads.

def latest_messages(spark, base):
    """Newest 50 rows of one (room, bucket), newest first."""
    return history.latest_messages(_read(spark, base, "bucketed_messages"))


def page_messages(spark, base):
    """The next 50 rows of one (room, bucket) older than a cursor id."""
    return history.page_messages(_read(spark, base, "bucketed_messages"))


def room_history_pages(spark, base):
    """Every row of a room numbered newest first, into pages that restart per bucket."""
    return history.room_history_pages(_read(spark, base, "bucketed_messages"))


def message_order(spark, base):
    """Time order and insert instant decoded from every distinct message id."""
    return history.message_order_table(_read(spark, base, "chat_messages"))


def room_partition(spark, base):
    """All target rows of one room and month bucket."""
    return history.room_partition(_read(spark, base, "bucketed_messages"), "room_999", "2026-07")


def filter_attributes(spark, base):
    """Target rows of the given message types and devices."""
    return history.filter_attributes(_read(spark, base, "bucketed_messages"), ["image", "file"], ["ios"])


def preview(spark, base, n: int = 5):
    """A few unchanged target rows."""
    return history.preview(_read(spark, base, "bucketed_messages"), n)


def room_sessions(spark, base):
    """Conversation sessions per room, split at silences over 30 minutes."""
    return history.room_sessions(_read(spark, base, "bucketed_messages"))


def session_first_answer(spark, base):
    """Per conversation session: its opener, and how long until a second author first wrote."""
    return history.session_first_answer(_read(spark, base, "bucketed_messages"))


def room_response_times(spark, base):
    """Per room and UTC day: messages answered by another author, with mean and longest answer time."""
    return history.room_response_times(_read(spark, base, "bucketed_messages"))


def agent_answer_times(spark, base):
    """Per support agent and UTC day: answers given and the mean time customers waited for them."""
    return answers.agent_answer_times(_read(spark, base, "chat_messages"), _read(spark, base, "chat_users"))


def agent_mood_effect(spark, base):
    """Per support agent: how often customers sound better or worse after the agent's answers."""
    return answers.agent_mood_effect(_read(spark, base, "chat_messages"), _read(spark, base, "chat_users"),
                                     _read(spark, base, "stopwords"), _read(spark, base, "sentiment_terms"))


def late_message_report(spark, base):
    """Per event month: rows whose id was written long after, or before, the event time."""
    return history.late_message_report(_read(spark, base, "chat_messages"))


def room_history_all_tiers(spark, base):
    """One room's whole history across live table and archive, newest first."""
    return history.room_history_all_tiers(_read(spark, base, "bucketed_messages"),
                                          _read(spark, base, "cold_archive"))


def search_messages(spark, base):
    """The 20 stored messages, live or archived, that best match a lost connection in Vietnamese."""
    return search.search_messages(_read(spark, base, "bucketed_messages"), _read(spark, base, "cold_archive"))


# Lifecycle.

def archive_cold_overwrite(spark, base):
    """Archive live rows older than the cutoff, replacing the archive; returns it."""
    path = _working_archive(spark, base)
    archive_jobs.archive_cold(spark, _read(spark, base, "bucketed_messages"), path, as_of=DEFAULT_AS_OF,
                              mode="overwrite")
    return read_archive(spark, path)


def archive_cold_merge(spark, base):
    """Merge live cold rows into the existing archive; returns the archive."""
    path = _working_archive(spark, base)
    archive_jobs.archive_cold(spark, _read(spark, base, "bucketed_messages"), path, as_of=DEFAULT_AS_OF,
                              mode="merge")
    return read_archive(spark, path)


def expire_ttl(spark, base):
    """Rewrite the target without expired rows; returns the new target."""
    target = _working_target(spark, base)
    archive_jobs.expire_table(spark, target, as_of=DEFAULT_AS_OF)
    return read_bucketed(spark, target)


def expiring_soon(spark, base):
    """Per (room, bucket): live rows and rows whose lifetime ends within a week."""
    return lifecycle.expiring_soon(_read(spark, base, "bucketed_messages"))


def retention_summary(spark, base):
    """Per room: stored, live, expired and cold rows, and rows already archived."""
    return lifecycle.retention_summary(_read(spark, base, "bucketed_messages"), _read(spark, base, "cold_archive"))


def archive_partition_counts(spark, base):
    """Per archive (year, month): rows, rooms and time range."""
    return lifecycle.archive_partition_counts(_read(spark, base, "cold_archive"))


def archive_reconciliation(spark, base):
    """Keys an archive run would hold against the archive, counted by status."""
    return lifecycle.archive_reconciliation(_read(spark, base, "bucketed_messages"),
                                            _read(spark, base, "cold_archive"))


def retention_run(spark, base):
    """Archive cold rows, then expire the target; returns both new states."""
    target, archive_path = _working_target(spark, base), _working_archive(spark, base)
    archive_jobs.retention_run(spark, target, archive_path, as_of=DEFAULT_AS_OF)
    return archive_jobs.tiered_state(spark, target, archive_path)


def compact_target_table(spark, base):
    """Rewrite the target newest message first within each room and month; returns the new table."""
    view = "bucketed_messages_in_order"
    compact.compact_table(spark, _read(spark, base, "bucketed_messages"), view, scratch_path(spark, view))
    return spark.table(view)


def restore_archived_messages(spark, base):
    """Bring the first three months of 2026 back from the archive; returns the new target."""
    target = _working_target(spark, base)
    restore.restore_archived_messages(spark, _read(spark, base, "cold_archive"), target, ["2026-01", "2026-02", "2026-03"],
                                      as_of=DEFAULT_AS_OF)
    return read_bucketed(spark, target)


def erase_user_messages(spark, base):
    """Erase every message of one user from the export, the target and the archive; returns what remains of all three."""
    source = scratch_path(spark, "chat_messages")
    _read(spark, base, "chat_messages").write.parquet(source)
    target, archive = _working_target(spark, base), _working_archive(spark, base)
    erase.erase_user_messages(spark, ["user_1"], source, target, archive, scratch_path(spark, "erasures"))
    rest = spark.read.schema(CHAT_MESSAGES).parquet(source)
    stored = archive_jobs.tiered_state(spark, target, archive)
    return stored.unionByName(rest.withColumn("tier", F.lit("source")), allowMissingColumns=True)


def repair_moved_messages(spark, base):
    """Leave every message of the target and the archive in one month only; returns both new tables."""
    target, archive = _working_target(spark, base), _working_archive(spark, base)
    repair.repair_moved_messages(spark, _read(spark, base, "chat_messages"), target, archive)
    return archive_jobs.tiered_state(spark, target, archive)


def nightly_maintenance(spark, base):
    """Migrate the export, archive cold rows, drop expired ones; returns both new tables."""
    target, archive = _working_target(spark, base), _working_archive(spark, base)
    nightly.nightly_maintenance(spark, _read(spark, base, "chat_messages"), target, archive, scratch_path(spark, "nightly"),
                                as_of=DEFAULT_AS_OF)
    return archive_jobs.tiered_state(spark, target, archive)


# Migration.

def migrate_upsert(spark, base):
    """Migrate the raw export into the target, incoming rows replacing stored ones."""
    target = _working_target(spark, base)
    migrate_jobs.migrate(spark, _read(spark, base, "chat_messages"), target, as_of=DEFAULT_AS_OF)
    return read_bucketed(spark, target)


def migrate_insert_if_absent(spark, base):
    """Migrate only keys the target lacks, never touching stored rows."""
    target = _working_target(spark, base)
    migrate_jobs.migrate(spark, _read(spark, base, "chat_messages"), target, as_of=DEFAULT_AS_OF,
                         on_conflict="insert_if_absent")
    return read_bucketed(spark, target)


def cut_over_live_chat(spark, base):
    """Migrate the export, then fill the gaps from the live feed; returns the new target."""
    target = _working_target(spark, base)
    cutover.cut_over(spark, _read(spark, base, "chat_messages"), _feed(spark, base), target, scratch_path(spark, "cut_over"),
                     as_of=DEFAULT_AS_OF)
    return read_bucketed(spark, target)


def validate_chat_export(spark, base):
    """Raw-export rows the keyed target cannot accept, with the reason."""
    return keys.validate_chat_export(_read(spark, base, "chat_messages"))


def dedupe_chat_export(spark, base):
    """Latest written row per source key of the raw export."""
    return keys.dedupe_chat_export(_read(spark, base, "chat_messages"))


def migration_reconciliation(spark, base):
    """Deduplicated source against the target, key by key, counted by status."""
    source = keys.dedupe_chat_export(_read(spark, base, "chat_messages"))
    target = _read(spark, base, "bucketed_messages")
    valid = keys.is_timeuuid("message_id") & F.col("timestamp").isNotNull()
    invalid = source.filter(~valid).select(F.lit("invalid").alias("status"))
    keyed = source.filter(valid).withColumn("bucket_id", F.date_format("timestamp", "yyyy-MM"))
    compared = lifecycle.compare_keyed(keyed, target, "only_source", "only_target")
    return lifecycle.status_counts(compared.unionByName(invalid),
                                   ["only_source", "only_target", "same", "different", "invalid"])


def create_chat_tables(spark, base):
    """Create the namespace and both tables if missing, and describe them with the rows they hold.

    A source table that this call has created is loaded with the export; an existing one is never written to.
    """
    export = _read(spark, base, "chat_messages")
    existed = spark.catalog.tableExists("chat_system.chat_messages")
    described = create_tables(spark, "chat_system", scratch_path(spark, "chat_system"))
    if not existed:
        export.write.insertInto("chat_system.chat_messages")
    rows = [spark.table(f"chat_system.{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
            for t in ("chat_messages", "chat_messages_bucketed")]
    return described.join(rows[0].unionAll(rows[1]), "table_name")


def assign_message_ids(spark, base):
    """New unique version-1 ids for raw-export rows whose id carries no time."""
    chat = _read(spark, base, "chat_messages")
    existing = chat.select("message_id").unionByName(_read(spark, base, "bucketed_messages").select("message_id"))
    return keys.assign_message_ids(chat, existing)


# Text.

def clean_messages(spark, base):
    """Cleaned text of every target row, written as a table and read back."""
    out = text.clean_messages(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"))
    path = scratch_path(spark, "cleaned_messages")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_stopwords_query(spark, base):
    """Normalised, distinct stopwords."""
    return load_stopwords(_read(spark, base, "stopwords"))


def extract_emoticons(spark, base):
    """Emoticons of every target row, in order with repeats."""
    return text.emoticons_table(_read(spark, base, "bucketed_messages"))


def emoticon_counts(spark, base):
    """Occurrences of each emoticon and the rows using it."""
    return text.emoticon_counts(_read(spark, base, "bucketed_messages"))


def segment_words(spark, base):
    """Words of every target row, known compounds joined by '_'."""
    return text.segment_words(_read(spark, base, "bucketed_messages"), _read(spark, base, "compound_words"))


def term_frequencies_by_room(spark, base):
    """Per room, the 20 most frequent cleaned words."""
    return text.term_frequencies_by_room(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"))


def top_terms(spark, base):
    """The 100 most frequent cleaned words and the rows using each."""
    return text.top_terms(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"))


def trending_terms(spark, base):
    """Per week, the 20 cleaned words of the target that rose most over the four weeks before."""
    return trends.trending_terms(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"))


def discover_compound_words(spark, base):
    """Neighbouring words of the target that belong together but are not in the compound lexicon."""
    return trends.discover_compound_words(_read(spark, base, "bucketed_messages"), _read(spark, base, "compound_words"))


def lexicon_sentiment(spark, base):
    """Lexicon score, matches and label of every target row."""
    return text.lexicon_sentiment(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"),
                                  _read(spark, base, "sentiment_terms"))


def room_sentiment_daily(spark, base):
    """Per room and UTC day: label mix and mean lexicon score."""
    return text.room_sentiment_daily(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"),
                                     _read(spark, base, "sentiment_terms"))


def message_topics(spark, base):
    """The subject of every target row, one of ten; the typical words of each are written and logged."""
    rows, model = topics.message_topics(_read(spark, base, "bucketed_messages"), _read(spark, base, "stopwords"))
    if model is not None:
        words = spark.createDataFrame(model.typical_words(), "topic int, rank int, word string, share double")
        path = scratch_path(spark, "topic_words")
        words.write.parquet(path)
        log.info("typical words of the topics: %s", path)
    return rows


# Streaming over the live feed; each runs the stream over what the feed holds and returns the final result.

def _feed(spark, base):
    from chatlens.streaming.feed import read_feed
    from chatlens.sources.tables import table_path

    configure(spark)
    return read_feed(spark, table_path(base, "message_stream"))


def stream_dedup_messages(spark, base):
    """The live feed, each message once from its first delivery."""
    from chatlens.streaming import jobs

    return jobs.run_dedup(spark, _feed(spark, base), scratch_path(spark, "stream_dedup"),
                          scratch_path(spark, "stream_dedup-checkpoint"))


def stream_late_rows(spark, base):
    """Feed rows without event time or beyond the allowed lateness, with the reason."""
    from chatlens.streaming import jobs

    return jobs.run_late_rows(spark, _feed(spark, base), scratch_path(spark, "stream_late"),
                              scratch_path(spark, "stream_late-checkpoint"))


def stream_room_window_counts(spark, base):
    """Counted feed rows per room and UTC hour window."""
    from chatlens.streaming import jobs

    return jobs.run_window_counts(spark, _feed(spark, base), scratch_path(spark, "stream_windows"),
                                  scratch_path(spark, "stream_windows-checkpoint"),
                                  late_path=scratch_path(spark, "stream_windows-late"))


def stream_hot_rooms(spark, base):
    """Per UTC hour window of the feed, the busiest room and its share."""
    from chatlens.streaming import jobs

    counts = jobs.run_window_counts(spark, _feed(spark, base), scratch_path(spark, "stream_hot"),
                                    scratch_path(spark, "stream_hot-checkpoint"))
    return jobs.hot_rooms(counts)


def stream_clean_messages(spark, base):
    """Cleaned text of each feed message once."""
    from chatlens.streaming import jobs

    return jobs.run_clean(spark, _feed(spark, base), _read(spark, base, "stopwords"),
                          scratch_path(spark, "stream_clean"), scratch_path(spark, "stream_clean-checkpoint"))


def stream_sentiment_windows(spark, base):
    """Lexicon sentiment mix per room and UTC hour window of the feed."""
    from chatlens.streaming import jobs

    return jobs.run_sentiment_windows(spark, _feed(spark, base), _read(spark, base, "stopwords"),
                                      _read(spark, base, "sentiment_terms"),
                                      scratch_path(spark, "stream_sentiment"),
                                      scratch_path(spark, "stream_sentiment-checkpoint"))


def stream_migrate_to_bucketed(spark, base):
    """Upsert feed messages into a copy of the target; returns the target."""
    from chatlens.streaming import jobs

    target = _working_target(spark, base)
    return jobs.run_stream_migrate(spark, _feed(spark, base), target,
                                   scratch_path(spark, "stream_migrate-checkpoint"))


def stream_closed_windows(spark, base):
    """Feed window counts of windows that can no longer change."""
    from chatlens.streaming import jobs

    out = scratch_path(spark, "stream_closed")
    jobs.run_window_counts(spark, _feed(spark, base), out, scratch_path(spark, "stream_closed-checkpoint"))
    return jobs.closed_windows(spark, out)


def stream_unanswered_customers(spark, base):
    """Customers in the feed who waited over half an hour for an agent, or still wait."""
    from chatlens.streaming import waits

    return waits.run_unanswered(spark, _feed(spark, base), _read(spark, base, "chat_users"),
                                scratch_path(spark, "stream_waits"), scratch_path(spark, "stream_waits-checkpoint"))

"""Team form kept current as team lines stream in.

A line is part of the form of its team's next ten games, and of no others.  So
each micro-batch writes its lines to a log, finds the games from each changed
line up to the tenth after it, and writes the form of these games alone to an
upsert log.  A line that a correction moves to another date changes the games
after its old place as well.  A repeated line is removed by the latest-delivery
rule.  Replaying a batch after a failure overwrites its own earlier attempt in
both logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.cleaning import current_team_box, current_team_lines
from courtline.plans.moneyline import trailing_team_form
from courtline.sources.schemas import TEAM_BOX
from courtline.streaming.upserts import current_rows, epoch_folder, newest_epoch, write_batch

FORM_KEYS = ["game_id", "team_id"]
PLACE = ["team_id", "game_date", "game_id"]
FORM_COLUMNS = ["game_id", "team_id", "pts_roll", "win_rate_roll", "rest_days"]


def games_after(lines: DataFrame, changed: DataFrame, n: int = 10) -> DataFrame:
    """Keys of the lines at the places in ``changed`` and of the ``n`` after each."""
    both = lines.select(*PLACE, F.lit(1).alias("_line")).union(changed.select(*PLACE, F.lit(0)))
    upto = Window.partitionBy("team_id").orderBy("game_date", "game_id", "_line") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = both.withColumn("_nth", F.sum("_line").over(upto))
    before = F.max(F.when(F.col("_line") == 0, F.col("_nth"))).over(upto)
    return numbered.withColumn("_since", F.col("_nth") - before) \
        .filter((F.col("_line") == 1) & (F.col("_since") <= n + 1)).select(*FORM_KEYS)


def start_team_form(spark: SparkSession, source: str, schedule: DataFrame, out: str,
                    files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(TEAM_BOX)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = [F.col("loaded_at"), F.col("feed_seq")]
        log_path = epoch_folder(spark, f"{out}/lines", batch_id, FORM_KEYS, latest)
        form_path = epoch_folder(spark, f"{out}/form", batch_id, FORM_KEYS)
        write_batch(current_team_box(batch), log_path, batch_id)
        log = spark.read.parquet(log_path)
        new = log.filter(F.col("batch_id") == batch_id)
        log = log.join(new.select("team_id").distinct(), "team_id", "left_semi")
        lines = current_team_lines(log.drop("batch_id"), schedule)
        # Old and new places of the lines that came, and of games that only now count as played.
        changed = log.join(new.select(*FORM_KEYS), FORM_KEYS, "left_semi").select(*PLACE)
        known = current_rows(spark, form_path, FORM_KEYS)
        if known is not None:
            changed = changed.union(lines.join(known, FORM_KEYS, "left_anti").select(*PLACE))
        form = trailing_team_form(lines).join(games_after(lines, changed), FORM_KEYS, "left_semi")
        write_batch(form.select(*FORM_COLUMNS), form_path, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return lines.writeStream.foreachBatch(upsert) \
        .option("checkpointLocation", f"{out}/_checkpoints/form") \
        .trigger(**trigger).start()


def current_team_form(spark: SparkSession, out: str) -> DataFrame:
    path = newest_epoch(spark, f"{out}/form")
    rows = path and current_rows(spark, path, FORM_KEYS)
    if rows is None:
        return spark.createDataFrame([], "game_id string, team_id bigint, pts_roll double, "
                                         "win_rate_roll double, rest_days int")
    return rows.select(*FORM_COLUMNS)


def run_team_form(spark: SparkSession, source: str, schedule: DataFrame, out: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed line, then return the current form rows."""
    start_team_form(spark, source, schedule, out, files_per_trigger).awaitTermination()
    return current_team_form(spark, out)


def streaming_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    from courtline.session import new_run_dir
    from courtline.sources.tables import LeagueTables, stream_path
    return run_team_form(spark, stream_path(root, "team_box"),
                         LeagueTables(spark, root).game_schedule,
                         new_run_dir(spark, "team_form_stream"))

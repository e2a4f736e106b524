"""Query plans for the warehouse: food dimension, dead-letter table, facts and reports.

Each public function takes ``(spark, root)`` and returns a lazy DataFrame over
the whole input. The stored dimension and dead-letter table are the
``food_catalog`` and ``unit_alternates`` inputs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderno.operators import catalog as C
from caderno.operators import dimensions as D
from caderno.operators import expert_labels as EL
from caderno.operators import facts as FT
from caderno.operators import habits as HB
from caderno.operators import health as H
from caderno.operators import insights as I
from caderno.operators import meals as M
from caderno.operators import notes as N
from caderno.operators import progress as P
from caderno.operators import reports as R
from caderno.operators import similar_names as SN
from caderno.operators import spelling as SP
from caderno.plans import bronze as B
from caderno.sources import tables
from caderno.sources.lake import default_root, ensure_checkpoint_dir

# Load time stamped on dead-letter rows by the query form of the load; jobs pass their own.
DEFAULT_LOAD_TIME = _dt.datetime(2027, 1, 1, 0, 0, 0)


def count_food_units(spark: SparkSession, root: str) -> DataFrame:
    """Item count per (food, unit): the frequency that decides the leading unit."""
    return M.count_food_units(B.extract_meals(spark, root))


def canonical_unit(spark: SparkSession, root: str) -> DataFrame:
    """Each food's most frequent unit."""
    return D.canonical_unit(count_food_units(spark, root))


def alternate_units(spark: SparkSession, root: str) -> DataFrame:
    """Non-leading units of foods written with more than one unit, ranked."""
    return D.alternate_units(count_food_units(spark, root))


def food_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 64-bit keys of every food and food-unit pair."""
    return D.food_surrogate_key(count_food_units(spark, root))


def new_food_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foods seen in meals that the stored dimension does not hold."""
    return D.new_food_keys(canonical_unit(spark, root), tables.food_catalog(spark, root))


def load_food_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Stored dimension plus new foods as pending rows with their leading unit."""
    return D.extend_dimension(count_food_units(spark, root), tables.food_catalog(spark, root))


def dimension_unit_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored foods whose unit no longer leads, with how many of their items go unpriced."""
    return D.dimension_unit_drift(B.enrich_meals(spark, root), tables.food_catalog(spark, root))


def load_unit_dlq(spark: SparkSession, root: str) -> DataFrame:
    """Stored dead-letter rows plus unseen alternate food-unit pairs."""
    return D.load_unit_dlq(
        B.enrich_meals(spark, root), tables.unit_alternates(spark, root), F.lit(DEFAULT_LOAD_TIME)
    )


def _items_and_dimension(spark: SparkSession, root: str, parsed: DataFrame | None = None):
    """Meal items, written once to the checkpoint folder as most plans read them several times, and the dimension."""
    parsed = B.parsed_notes(spark, root) if parsed is None else parsed
    ensure_checkpoint_dir(spark, f"{default_root(spark)}/_checkpoints")
    items = M.enrich_meals(N.extract_meals(parsed)).checkpoint()
    return items, D.load_food_dimension(items, tables.food_catalog(spark, root))


def build_diet_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every eaten item priced in nutrients through the food dimension."""
    items, dim = _items_and_dimension(spark, root)
    return FT.diet_fact(items, dim)


def daily_exercise(spark: SparkSession, root: str) -> DataFrame:
    """Calories burned per subject and day."""
    return FT.daily_exercise(build_diet_fact(spark, root))


def daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """Calories and protein eaten per subject and day."""
    return FT.daily_intake(build_diet_fact(spark, root))


def _activity_ids(spark: SparkSession, root: str, dim: DataFrame, subjects: DataFrame) -> DataFrame:
    return FT.subject_activity_ids(tables.profiles(spark, root), dim, subjects)


def daily_activity_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of each subject's tracked activity per day."""
    items, dim = _items_and_dimension(spark, root)
    dim = dim.checkpoint()  # for both readers; each would count all items again
    fact = FT.diet_fact(items, dim)
    return FT.daily_activity_hours(fact, _activity_ids(spark, root, dim, fact))


def _health(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Labels, enriched health and the health fact over one shared parse."""
    parsed = B.shared_parse(spark, root)
    items, dim = _items_and_dimension(spark, root, parsed)
    dim = dim.checkpoint()  # for both readers; each would count all items again
    fact = FT.diet_fact(items, dim)
    labels = N.extract_attributes(parsed)
    # Read for its subjects and for the fact: without the checkpoint both would extract all labels again.
    health = H.enrich_health(labels, tables.profiles(spark, root)).checkpoint()
    daily = FT.daily_measures(fact, _activity_ids(spark, root, dim, health))
    return labels, health, FT.health_fact(health, daily)


def build_health_fact(spark: SparkSession, root: str) -> DataFrame:
    """Health fact per subject and day: weight, basal need, intake, exercise, surplus, protein target."""
    return _health(spark, root)[2]


def body_composition(spark: SparkSession, root: str) -> DataFrame:
    """Fat and lean mass on days with a recorded body fat."""
    labels = N.extract_attributes(B.shared_parse(spark, root))
    return I.body_composition(labels, H.enrich_health(labels, tables.profiles(spark, root)))


def satisfaction_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of satisfaction with sleep, exercise, calories and protein per subject."""
    _, health, fact = _health(spark, root)
    return I.satisfaction_drivers(health, fact)


def habit_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Tasks, foods, exercise, mood and satisfaction that often fall on the same day."""
    parsed = B.shared_parse(spark, root)
    health = H.enrich_health(N.extract_attributes(parsed), tables.profiles(spark, root))
    days = HB.daily_habits(N.extract_tasks(parsed), M.enrich_meals(N.extract_meals(parsed)), health)
    ensure_checkpoint_dir(spark, f"{default_root(spark)}/_checkpoints")
    return HB.habit_patterns(days.checkpoint())


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Model-estimated foods by the calories that rest on them."""
    items, dim = _items_and_dimension(spark, root)
    valid, _ = C.parse_responses(tables.provider_responses(spark, root))
    dim = C.apply_estimates(dim, C.latest_estimates(valid))
    return I.review_queue(dim, FT.diet_fact(items, dim))


def similar_reviewed_foods(spark: SparkSession, root: str) -> DataFrame:
    """Up to three reviewed foods with the most similar names for each pending food."""
    ensure_checkpoint_dir(spark, f"{default_root(spark)}/_checkpoints")
    return SN.similar_reviewed_foods(load_food_dimension(spark, root), tables.reviewed_foods(spark, root))


def load_expert_labels(spark: SparkSession, root: str) -> DataFrame:
    """The food dimension with pending foods filled from settled expert labels."""
    return EL.apply_expert_labels(load_food_dimension(spark, root), tables.reviewed_foods(spark, root))


def correct_food_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Misspelled food names of meals and labels with the usual spelling of each."""
    B.ensure_checkpoint_dir(spark, f"{B.default_root(spark)}/_checkpoints")
    eaten, labelled = B.enrich_meals(spark, root).select("alimento"), tables.reviewed_foods(spark, root).select("nome_alimento")
    return SP.correct_spelling(SP.name_counts(eaten, labelled).checkpoint())


def diet_phases(spark: SparkSession, root: str) -> DataFrame:
    """Periods of losing and gaining weight, within or beyond the goal."""
    labels, health, fact = _health(spark, root)
    return P.diet_phases(R.weekly_health_summary(fact, FT.calendar_dimension(spark)), I.body_composition(labels, health))


def meal_plan_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Goals written in the notes against what was done of them, per subject and month."""
    parsed = B.shared_parse(spark, root)
    _, dim = _items_and_dimension(spark, root, parsed)
    return P.meal_plan_adherence(N.extract_meals(parsed), dim)


def daily_macros(spark: SparkSession, root: str) -> DataFrame:
    """Net nutrient totals per subject and calendar day, newest first."""
    return R.daily_macros(build_diet_fact(spark, root), FT.calendar_dimension(spark))


def day_detail(spark: SparkSession, root: str) -> DataFrame:
    """Itemised fact rows of the chosen days with food names."""
    items, dim = _items_and_dimension(spark, root)
    dim = dim.checkpoint()  # for both readers; each would count all items again
    return R.day_detail(FT.diet_fact(items, dim), dim)


def health_history(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's 50 newest health fact days."""
    return R.health_history(build_health_fact(spark, root))


def goal_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Calorie band targets and flags for calorie band, protein and exercise."""
    return R.goal_tracking(build_health_fact(spark, root))


def weekly_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and ISO week: mean weight, intake, surplus, exercise hours, days."""
    return R.weekly_health_summary(build_health_fact(spark, root), FT.calendar_dimension(spark))


def task_completion_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, month and category: tasks planned and done, rate and effort."""
    return R.task_completion_by_category(B.extract_tasks(spark, root))


def monthly_top_foods(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's five most frequent foods per month."""
    return R.monthly_top_foods(B.enrich_meals(spark, root))


def unknown_food_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Foods whose items get no nutrients, with counts and the reason."""
    items, dim = _items_and_dimension(spark, root)
    return R.unknown_food_backlog(items, dim)


def rejected_notes_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected notes per subject and reason."""
    current = B.current_notes(spark, root)
    return R.rejected_notes_report(N.quarantine_notes(N.parse_notes(current)), current)


def late_uploads_report(spark: SparkSession, root: str) -> DataFrame:
    """Uploads, late uploads, greatest delay and re-sends per subject."""
    return R.late_uploads_report(tables.note_files(spark, root))


def note_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current run of consecutive note days per subject."""
    return R.note_streaks(B.current_notes(spark, root))


def weight_rolling_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean and count of recorded weight."""
    return R.weight_rolling_average(B.enrich_health(spark, root))


def weight_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weight trend over the last 28 days and a 7-day forecast."""
    return R.weight_trend_forecast(B.enrich_health(spark, root))


def approx_distinct_foods_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct foods and subjects per month, exact item count."""
    return R.approx_distinct_foods_monthly(B.enrich_meals(spark, root))


def approx_calorie_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of daily intake per month."""
    return R.approx_calorie_percentiles(daily_intake(spark, root))


def approx_frequent_foods(spark: SparkSession, root: str) -> DataFrame:
    """Foods that make up at least 1% of all items."""
    return R.approx_frequent_foods(M.enrich_meals(N.extract_meals(B.shared_parse(spark, root))))


def preview_table(spark: SparkSession, root: str) -> DataFrame:
    """Any 1000 upload rows."""
    return R.preview(tables.note_files(spark, root), 1000)


def done_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Any 1000 done tasks with day, category and description."""
    return R.done_tasks(B.extract_tasks(spark, root))


def recent_meals(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 newest done meals."""
    return R.recent_meals(B.extract_meals(spark, root))


def audit_quantities(spark: SparkSession, root: str) -> DataFrame:
    """At most 100 items whose quantity is 10 or 0.5."""
    return R.audit_quantities(B.enrich_meals(spark, root))


# Same result as late_uploads_report, in plain SQL over the raw uploads table.
LATE_UPLOADS_SQL = """
WITH u AS (
  SELECT DISTINCT upload_id, subject_id, nome_arquivo, uploaded_at FROM note_files
), d AS (
  SELECT *, try_strptime(split_part(nome_arquivo, '.', 1), '%Y-%m-%d')::DATE AS dia
  FROM u
  WHERE regexp_matches(split_part(nome_arquivo, '.', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), r AS (
  SELECT *, date_diff('day', dia, CAST(uploaded_at AS DATE)) AS atraso,
         row_number() OVER (PARTITION BY subject_id, nome_arquivo ORDER BY uploaded_at, upload_id) AS n
  FROM d WHERE dia IS NOT NULL
)
SELECT subject_id, count(*) AS uploads,
       count(*) FILTER (WHERE atraso > 1) AS atrasados,
       max(atraso) AS atraso_max,
       count(*) FILTER (WHERE n > 1) AS reenvios
FROM r GROUP BY subject_id
"""

# Same result as note_streaks: islands of consecutive note days per subject.
NOTE_STREAKS_SQL = """
WITH cur AS (
  SELECT subject_id, nome_arquivo FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, nome_arquivo
                                 ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM note_files) WHERE rn = 1
), days AS (
  SELECT DISTINCT subject_id,
         try_strptime(split_part(nome_arquivo, '.', 1), '%Y-%m-%d')::DATE AS d
  FROM cur
  WHERE regexp_matches(split_part(nome_arquivo, '.', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), runs AS (
  SELECT subject_id, d,
         d - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY d) AS INTEGER) AS grp
  FROM days WHERE d IS NOT NULL
), islands AS (
  SELECT subject_id, grp, count(*) AS len, min(d) AS start, max(d) AS stop
  FROM runs GROUP BY subject_id, grp
)
SELECT subject_id, sum(len)::BIGINT AS dias, max(len) AS maior_sequencia,
       arg_min(start, (-len, start)) AS inicio_maior,
       arg_max(len, stop) AS ultima_sequencia
FROM islands GROUP BY subject_id
"""

"""Training, ranker scoring and report jobs over a table folder.

Training rows are built once per job and written to the shared checkpoint
folder, because the split, the quantile binning and every boosting round read
them.  Training saves its model; the scoring and report jobs load one, by
default the active version of the model registry, and never train.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import evaluation, model_registry, training
from hirelens.operators.features import build_features
from hirelens.operators.recommend import retrieve_top_jobs as _retrieve
from hirelens.operators.scoring import match_reasons_column, rank_top_n, similarity
from hirelens.plans.analytics import (CONTEXT_FEATURES_SQL, FEATURE_ROWS_CTE, JOB_ACTIVITY_FEATURES_SQL,
                                      LABEL_SERVED_ITEMS_SQL, SKILL_MATCH_FEATURES_SQL, served_features, served_rows, training_rows)
from hirelens.plans.serving import DEFAULT_AS_OF, retrieved_and_relevant
from hirelens.schemas import CONTENT_MODEL_VERSION, EVALUATION_VERSION, FEATURE_NAMES, RETRIEVAL_VERSION
from hirelens.session import scratch_dir
from hirelens.sources import training_file
from hirelens.sources.tables import Tables, is_missing_path

RANKER_VERSION = "ranker-v001"


def _split(t: Tables) -> training.Split:
    folder = scratch_dir(t.spark, "training-features")
    training_rows(t).write.parquet(folder)
    return training.chronological_split(t.spark.read.parquet(folder))


def _ranker(t: Tables, model_dir: str | None) -> training.RankerModel | None:
    """The model saved in ``model_dir``, or else the registry's active one; None if missing or unfit."""
    if model_dir is None:
        version = model_registry.active_version(t.model_versions)
        model = model_registry.stored_rankers(t.ranker_artifacts.where(F.col("version") == F.lit(version))).get(version)
        return model if model_registry.usable(model) else None
    try:
        return training.load_model(model_dir)
    except training.ModelIncompatible:
        return None
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _version(model: training.RankerModel | None) -> str:
    return (model.metadata.get("version") if model else None) or RANKER_VERSION


def _scored(rows: DataFrame, model: training.RankerModel | None) -> DataFrame:
    """``rows`` with ``score``: the ranker's, or NULL without one."""
    return rows.withColumn("score", model.score_column() if model else F.lit(None).cast("double"))


def build_training_set(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Labelled rows with their 26 features, written as JSON lines to ``out_path``.

    Without it they go to a new folder under the checkpoint folder. Features are computed once, for both
    the file and the result.
    """
    folder = scratch_dir(spark, "training-set")
    training_rows(Tables(spark, path)).write.parquet(f"{folder}/rows.parquet")
    rows = spark.read.parquet(f"{folder}/rows.parquet")
    training_file.write_training_rows(rows, out_path or f"{folder}/rows.jsonl")
    return rows


def read_training_rows(spark: SparkSession, path: str, file_path: str | None = None) -> DataFrame:
    """Round trip: write the folder's training rows to a file and read them back with checks."""
    if file_path is None:
        file_path = scratch_dir(spark, "training-rows") + "/rows.jsonl"
        build_training_set(spark, path, file_path)
    return training_file.read_training_rows(spark, file_path)


def _split_items(t: Tables) -> training.Split:
    """The split of the served items alone: it depends on request ids and times, not on features."""
    times = t.recommendation_requests.select("request_id", F.col("created_at").alias("served_at"))
    return training.chronological_split(t.recommendation_items.select("request_id", "job_id").join(times, "request_id"))


def chronological_split(spark: SparkSession, path: str) -> DataFrame:
    return _split_items(Tables(spark, path)).rows.select("request_id", "job_id", "split", "is_evaluation")


def split_summary(spark: SparkSession, path: str) -> DataFrame:
    return training.split_summary(_split_items(Tables(spark, path)))


def ranking_groups(spark: SparkSession, path: str) -> DataFrame:
    return training.ranking_groups(_split(Tables(spark, path)).rows)


def baseline_report(spark: SparkSession, path: str) -> DataFrame:
    split = _split(Tables(spark, path))
    return training.baseline_report(split.rows.where(F.col("is_evaluation")))


def train_ranker(spark: SparkSession, path: str, rounds: int = 80, model_dir: str | None = None) -> DataFrame:
    """Train the ranker, save it with its report, and return scores of the evaluation-split rows.

    The saved metrics hold the split's counts, the baselines and the comparison with the retrieval
    score. Without ``model_dir`` the model goes to a new folder under the checkpoint folder.
    """
    split = _split(Tables(spark, path))
    model = training.train_lambdamart(split.rows, training.TrainConfig(rounds=rounds))
    scored = _scored(split.rows.where(F.col("is_evaluation")), model)
    report = {
        "splits": training.split_summary(split),
        "baselines": training.baseline_report(scored.drop("score")),
        "comparison": training.compare_to_retrieval(scored, split.evaluation),
    }
    model.metrics |= {name: [r.asDict() for r in rows.collect()] for name, rows in report.items()}  # four rows at most
    training.save_model(model, model_dir or scratch_dir(spark, "ranker"))
    return scored.select("request_id", "job_id", "split", "label", "score")


def compare_to_baseline(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Ranker and retrieval-baseline NDCG@20 on the evaluation split, and whether the ranker wins."""
    t = Tables(spark, path)
    split = _split(t)
    scored = _scored(split.rows.where(F.col("is_evaluation")), _ranker(t, model_dir))
    return training.compare_to_retrieval(scored, split.evaluation)


def promote_ranker(spark: SparkSession, path: str, max_drop: float = 0.01, cards_dir: str | None = None) -> DataFrame:
    """Every stored ranker against the active one on the same rows, and which may be promoted.

    Writes a card for each promotable version (training window and size, features, metrics, place
    of the artifact) as JSON, without ``cards_dir`` under the checkpoint folder.
    """
    t = Tables(spark, path)
    split = _split(t)
    rows = split.rows.where(F.col("is_evaluation"))
    models = model_registry.stored_rankers(t.ranker_artifacts)
    folder = scratch_dir(spark, "version-quality")
    model_registry.version_quality(rows, models).write.parquet(folder)
    baseline = training.baseline_report(rows).where("baseline = 'retrieval'").first()["ndcg_at_20"]
    decided = model_registry.promotion_decisions(spark.read.parquet(folder), models, model_registry.active_version(t.model_versions),
                                                 baseline, max_drop)
    window = split.rows.where("split = 'train'").agg(F.min("served_at").alias("trained_from"), F.max("served_at").alias("trained_to"),
                                                     F.count("*").alias("training_rows"))
    cards = decided.where("decision = 'promotable'").join(t.model_versions.select("version", "artifact_path"), "version", "left")
    cards = cards.join(t.ranker_artifacts.select("version", "schema_version", "feature_names"), "version").crossJoin(F.broadcast(window))
    cards.write.mode("overwrite").json(cards_dir or scratch_dir(spark, "model-cards"))
    return decided.select("version", "ndcg_at_20", "recall_at_20", "mrr", "ndcg_diff", "recall_diff", "decision")


def score_with_ranker(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Ranker score of every served item's feature vector; NULL without a usable model."""
    t = Tables(spark, path)
    return _scored(served_features(t), _ranker(t, model_dir)).select("request_id", "job_id", "score")


def score_with_fallback(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Served items scored by the ranker with per-request min-max scaling, or content-scored."""
    t = Tables(spark, path)
    model = _ranker(t, model_dir)
    out = training.score_with_fallback(served_features(t), model, "request_id", _version(model), CONTENT_MODEL_VERSION)
    return out.select("request_id", "job_id", "score", "model_version", "fallback_used")


def recommend_with_ranker(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF, limit: int = 20,
                          model_dir: str | None = None) -> DataFrame:
    """Top jobs per eligible user scored by the ranker (min-max per user), with content fallback."""
    t = Tables(spark, path)
    model = _ranker(t, model_dir)
    r = _retrieve(t, 200)
    pairs = r.top.select(
        F.col("user_id").alias("request_id"), "user_id", "job_id",
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.col("score").alias("retrieval_score"), F.col("rank").alias("retrieval_position"),
        F.col("rank").alias("retrieval_rank"),
    )
    feats = build_features(pairs, r.cand_snaps, r.job_snaps, t.interactions, keep=["retrieval_rank", "j_posted_at", "j_created_at"])
    feats = feats.withColumn("recency", F.coalesce("j_posted_at", "j_created_at")).drop("j_posted_at", "j_created_at")
    scored = training.score_with_fallback(feats, model, "request_id", _version(model), CONTENT_MODEL_VERSION)
    scored = scored.withColumn(
        "match_reasons", match_reasons_column(similarity(F.col("retrieval_score")))
    )
    top = rank_top_n(scored, "user_id", limit,
                     score="score", recency="recency", tie="retrieval_rank")
    return top.select(
        "user_id", F.col("position").cast("int").alias("position"), "job_id", "score", "match_reasons",
        F.lit(r.candidate_count).cast("int").alias("candidate_count"), "model_version",
        F.lit(RETRIEVAL_VERSION).alias("retrieval_version"), "fallback_used",
    )


def evaluate_ranker(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Long report ``section, segment, metric, k, value`` for the ranker on the evaluation split.

    Without a usable model its metrics are left out, ``ranking available`` is 0, and the baselines
    and counts are still reported.
    """
    t = Tables(spark, path)
    split = _split(t)
    model = _ranker(t, model_dir)
    ev = _scored(split.rows.where(F.col("is_evaluation")), model)
    parts = [spark.createDataFrame([("ranking", "all", "available", None, float(model is not None))],
                                   "section string, segment string, metric string, k int, value double")]

    def longify(df: DataFrame, section: str, segment_col: str | None, metrics: list[str], k_col: str | None):
        seg = F.col(segment_col) if segment_col else F.lit("all")
        kk = F.col(k_col).cast("int") if k_col else F.lit(None).cast("int")
        return df.select(
            F.lit(section).alias("section"), seg.alias("segment"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("m"), kk.alias("k"),
        ).select("section", "segment", "m.metric", "k", "m.value")

    if model is not None:
        lists = evaluation.list_metric_table(ev, [])
        parts.append(longify(lists, "ranking", None, ["recall", "ndcg", "mrr", "requests", "rows"], "k"))
        parts.append(longify(evaluation.coverage_metrics(ev), "coverage", None,
                             ["candidate_jobs", "unique_jobs", "catalog_coverage"], "k"))
        parts.append(longify(evaluation.diversity_metrics(ev, t.jobs), "diversity", None,
                             ["mean_companies", "mean_titles", "mean_company_ratio"], "k"))
        parts.append(longify(evaluation.segment_metrics(ev), "segments", "segment",
                             ["rows", "requests", "recall", "ndcg", "mrr"], "k"))
        compared = training.compare_to_retrieval(ev, split.evaluation)
        parts.append(longify(compared, "comparison", None,
                             ["ranker_ndcg_at_20", "retrieval_ndcg_at_20", "beats_selected_baseline"], None))
    parts.append(longify(training.split_summary(split), "dataset", "split", ["rows", "requests"], None))
    parts.append(longify(training.baseline_report(ev.drop("score")), "baselines", "baseline",
                         ["ndcg_at_20", "mrr", "requests"], None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluation_report(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """The versioned offline report: retrieval, ranking, reliability and dataset counts."""
    t = Tables(spark, path)
    n_active = t.jobs.where(F.col("is_active")).count()
    if n_active == 0:
        raise ValueError("no active jobs to evaluate")
    retrieval = evaluation.evaluate_retrieval(*retrieved_and_relevant(t), t.candidate_profiles, t.jobs, n_active)
    ret_long = retrieval.select(
        F.lit("retrieval").alias("section"), "segment",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in ["cases", "recall", "ndcg", "mrr", "coverage", "mean_companies",
                                      "mean_titles"]])).alias("m"), "k",
    ).select("section", "segment", "m.metric", "k", "m.value")
    rel = evaluation.reliability_metrics(t.recommendation_requests)
    rel_long = rel.select(
        F.lit("reliability").alias("section"), F.lit("all").alias("segment"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in rel.columns])).alias("m"), F.lit(None).cast("int").alias("k"),
    ).select("section", "segment", "m.metric", "k", "m.value")
    counts = spark.createDataFrame(
        [("dataset", "all", "active_jobs", None, float(n_active))], "section string, segment string, metric string, k int, value double"
    )
    ranking = evaluate_ranker(spark, path, model_dir)
    out = ret_long.unionByName(rel_long).unionByName(counts).unionByName(ranking)
    return out.withColumn("report_version", F.lit(EVALUATION_VERSION))


def feature_drift(spark: SparkSession, path: str, bins: int = 10) -> DataFrame:
    """Population stability index per feature: training-split rows against recent serving.

    Bin edges are train-split deciles per feature (approximate quantiles); the
    recent window is the evaluation split.  Returns per feature the PSI, the
    two means and the row counts.
    """
    split = _split(Tables(spark, path))
    rows = split.rows
    train = rows.where(F.col("split") == "train")
    recent = rows.where(F.col("is_evaluation"))
    probs = [i / bins for i in range(1, bins)]
    edges = train.approxQuantile(FEATURE_NAMES, probs, 0.001)
    stacked_cols = []
    for n, e in zip(FEATURE_NAMES, edges):
        uniq = sorted(set(e))
        b = F.lit(0)
        for edge in uniq:
            b = b + F.when(F.col(n) > F.lit(edge), 1).otherwise(0)
        stacked_cols.append(F.struct(F.lit(n).alias("feature"), b.alias("bin"), F.col(n).alias("v")))
    tagged = rows.where((F.col("split") == "train") | F.col("is_evaluation")).select(
        F.when(F.col("is_evaluation"), F.lit("recent")).otherwise(F.lit("train")).alias("side"),
        F.explode(F.array(*stacked_cols)).alias("s"),
    ).select("side", "s.feature", "s.bin", "s.v")
    counts = tagged.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "recent").alias("n_recent")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("feature")
    eps = 1e-6
    p = F.greatest(F.col("n_train") / F.sum("n_train").over(w), F.lit(eps))
    q = F.greatest(F.col("n_recent") / F.sum("n_recent").over(w), F.lit(eps))
    psi = counts.withColumn("term", (q - p) * F.log(q / p)).groupBy("feature").agg(F.sum("term").alias("psi"))
    means = tagged.groupBy("feature").agg(
        F.avg(F.when(F.col("side") == "train", F.col("v"))).alias("train_mean"),
        F.avg(F.when(F.col("side") == "recent", F.col("v"))).alias("recent_mean"),
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "recent").alias("recent_rows"),
    )
    return psi.join(means, "feature").select(
        "feature", "psi", "train_mean", "recent_mean", "train_rows", "recent_rows",
        (F.col("psi") > 0.2).alias("drifted"),
    )


def served_scores(spark: SparkSession, path: str) -> DataFrame:
    """Logged ranking scores with labels (used by the served-list reports)."""
    return served_rows(Tables(spark, path))


# -- reference SQL ------------------------------------------------------------
# DuckDB statements over the service tables registered as views under their
# names; each states what the query of the same name returns with its default
# parameters, and the tests compare the two.

SPLIT_ASSIGNMENT_CTE = """
rows AS (
    SELECT i.request_id, i.job_id, r.created_at AS served_at
    FROM recommendation_items i JOIN recommendation_requests r ON r.request_id = i.request_id
),
ordered AS (
    SELECT request_id, row_number() OVER (ORDER BY min(served_at), request_id) AS pos, count(*) OVER () AS n
    FROM rows GROUP BY request_id
),
sizes AS (
    SELECT n, CASE WHEN n >= 3 AND t0 + v >= n THEN greatest(1, n - v - 1) ELSE t0 END AS t, v
    FROM (SELECT n, greatest(1, least(n, floor(CAST(0.7 AS DOUBLE) * n))) AS t0,
                 CASE WHEN n >= 3 THEN greatest(1, floor(CAST(0.15 AS DOUBLE) * n))
                      ELSE floor(CAST(0.15 AS DOUBLE) * n) END AS v
          FROM (SELECT DISTINCT n FROM ordered))
),
assigned AS (
    SELECT o.request_id,
           CASE WHEN o.pos <= s.t THEN 'train' WHEN o.pos <= s.t + s.v THEN 'validation' ELSE 'test' END AS split,
           CASE WHEN s.n - s.t - s.v > 0 THEN 'test' WHEN s.v > 0 THEN 'validation' ELSE 'train' END AS evaluation
    FROM ordered o CROSS JOIN sizes s
)
"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + SPLIT_ASSIGNMENT_CTE + """
SELECT r.request_id, r.job_id, a.split, a.split = a.evaluation AS is_evaluation
FROM rows r JOIN assigned a ON a.request_id = r.request_id
"""

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_ASSIGNMENT_CTE + """,
labelled AS (SELECT r.request_id, a.split FROM rows r JOIN assigned a ON a.request_id = r.request_id),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test'), ('all')) v(split))
SELECT nm.split,
       count(l.request_id) AS rows,
       count(DISTINCT l.request_id) AS requests,
       (SELECT any_value(evaluation) FROM assigned) AS evaluation_split
FROM names nm
LEFT JOIN labelled l ON l.split = nm.split OR nm.split = 'all'
GROUP BY nm.split
"""

BASELINE_REPORT_SQL = "WITH " + SPLIT_ASSIGNMENT_CTE + """,
ctx AS (""" + CONTEXT_FEATURES_SQL + """),
skill AS (""" + SKILL_MATCH_FEATURES_SQL + """),
act AS (""" + JOB_ACTIVITY_FEATURES_SQL + """),
lab AS (""" + LABEL_SERVED_ITEMS_SQL + """),
eval_rows AS (
    SELECT r.request_id, r.job_id, l.label, c.retrieval_score, k.skill_overlap_ratio, a.job_popularity_30d,
           c.job_age_days
    FROM rows r
    JOIN assigned s ON s.request_id = r.request_id AND s.split = s.evaluation
    JOIN ctx c ON c.request_id = r.request_id AND c.job_id = r.job_id
    JOIN skill k ON k.request_id = r.request_id AND k.job_id = r.job_id
    JOIN act a ON a.request_id = r.request_id AND a.job_id = r.job_id
    JOIN lab l ON l.request_id = r.request_id AND l.job_id = r.job_id
),
scored AS (
    SELECT 'retrieval' AS baseline, request_id, job_id, label, retrieval_score AS score FROM eval_rows
    UNION ALL SELECT 'skill_overlap', request_id, job_id, label, skill_overlap_ratio FROM eval_rows
    UNION ALL SELECT 'popularity', request_id, job_id, label, job_popularity_30d FROM eval_rows
    UNION ALL SELECT 'newest', request_id, job_id, label, -job_age_days FROM eval_rows
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY baseline, request_id ORDER BY score DESC, job_id) AS rnk,
              row_number() OVER (PARTITION BY baseline, request_id ORDER BY label DESC, job_id) AS ideal_rnk
    FROM scored
),
per_request AS (
    SELECT baseline, request_id,
           sum(CASE WHEN rnk <= 20 THEN (pow(2, label) - 1) / log2(rnk + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN ideal_rnk <= 20 THEN (pow(2, label) - 1) / log2(ideal_rnk + 1) ELSE 0 END) AS idcg,
           coalesce(1.0 / min(CASE WHEN label > 0 THEN rnk END), 0) AS rr
    FROM ranked GROUP BY baseline, request_id
),
names AS (SELECT * FROM (VALUES ('retrieval'), ('skill_overlap'), ('popularity'), ('newest')) v(baseline))
SELECT n.baseline,
       coalesce(avg(CASE WHEN p.idcg > 0 THEN p.dcg / p.idcg ELSE 0 END), 0)::DOUBLE AS ndcg_at_20,
       coalesce(avg(p.rr), 0)::DOUBLE AS mrr,
       count(p.request_id) AS requests
FROM names n LEFT JOIN per_request p ON p.baseline = n.baseline
GROUP BY n.baseline
"""

BUILD_TRAINING_SET_SQL = "WITH " + FEATURE_ROWS_CTE + """,
lab AS (""" + LABEL_SERVED_ITEMS_SQL + """)
SELECT f.request_id, f.user_id, f.job_id, f.as_of AS served_at, l.label, f.* EXCLUDE (request_id, user_id, job_id,
                                                                                     as_of)
FROM feature_rows f JOIN lab l ON l.request_id = f.request_id AND l.job_id = f.job_id
"""


READ_TRAINING_ROWS_SQL = "WITH " + FEATURE_ROWS_CTE + """,
lab AS (""" + LABEL_SERVED_ITEMS_SQL + """)
SELECT f.request_id, f.user_id, f.job_id, f.as_of AS served_at, l.label, f.schema_version,
       CAST(NULL AS VARCHAR) AS reject_reason,
       f.* EXCLUDE (request_id, user_id, job_id, as_of, schema_version)
FROM feature_rows f JOIN lab l ON l.request_id = f.request_id AND l.job_id = f.job_id
"""

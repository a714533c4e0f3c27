"""Offline evaluation of served lists, retrieved lists and rankers.

Everything is an aggregation per list (a request or a user's retrieved list)
followed by tiny global means, so the only shuffles are on the list key, and
the per-job steps (coverage) aggregate map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.ranking import DEFAULT_KS, mean_by_k, per_list_metrics, rank_lists
from hirelens.functions.text import casefold
from hirelens.operators.events import valid_events
from hirelens.operators.features import label_served_items
from hirelens.schemas import CONTENT_MODEL_VERSION, POSITIVE_EVENTS

SEGMENTS = ["all", "cold_start", "engaged", "remote_compatible", "remote_incompatible"]


def served_scored_rows(requests: DataFrame, items: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every served item with ``score = ranking_score``, its label and request metadata."""
    labels = label_served_items(requests, items, interactions)
    return (
        items.select("request_id", "job_id", "position", F.col("ranking_score").alias("score"))
        .join(labels, ["request_id", "job_id"])
        .join(
            requests.select("request_id", "user_id", "model_version", F.col("created_at").alias("served_at")),
            "request_id",
            "left",
        )
    )


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else F.col(c) for c in df.columns])


def list_metric_table(scored: DataFrame, group_cols: list[str] | None = None, ks=DEFAULT_KS,
                      list_col: str = "request_id") -> DataFrame:
    """Means by k (and ``group_cols``) of recall, NDCG and MRR over lists."""
    group_cols = group_cols or []
    ranked = rank_lists(scored, [*group_cols, list_col])
    per = per_list_metrics(ranked, [*group_cols, list_col], ks)
    out = mean_by_k(per, group_cols, ks)
    return _zero_fill(out, ["recall", "ndcg", "mrr", "requests", "rows"])


def recall_at_k(scored: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    return list_metric_table(scored, [], ks).select("k", "recall", "requests")


def ndcg_at_k(scored: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    return list_metric_table(scored, [], ks).select("k", "ndcg", "requests")


def mrr(scored: DataFrame) -> DataFrame:
    return list_metric_table(scored, [], (20,)).select("mrr", "requests")


def coverage_metrics(scored: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """``k, candidate_jobs, unique_jobs, catalog_coverage`` over the scored rows."""
    ranked = rank_lists(scored, ["request_id"])
    best = ranked.groupBy("job_id").agg(F.min("rank").alias("best_rank"))
    wide = best.agg(
        F.count("*").alias("candidate_jobs"),
        *[F.count_if(F.col("best_rank") <= k).alias(f"u{k}") for k in ks],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"u{k}").alias("u")) for k in ks]))
    return wide.select("candidate_jobs", stacked.alias("s")).select(
        F.col("s.k").cast("int").alias("k"),
        F.col("candidate_jobs").cast("long").alias("candidate_jobs"),
        F.col("s.u").cast("long").alias("unique_jobs"),
        F.when(F.col("candidate_jobs") > 0, F.col("s.u") / F.col("candidate_jobs"))
        .otherwise(0.0)
        .alias("catalog_coverage"),
    )


def diversity_per_list(ranked: DataFrame, jobs: DataFrame, list_col: str, ks=DEFAULT_KS) -> DataFrame:
    """Per list and k: distinct companies, distinct casefolded titles and rows in the cut."""
    j = jobs.select("job_id", "company_name", "title", F.lit(True).alias("_known"))
    joined = ranked.join(j, "job_id", "left")
    company = F.when(F.col("_known").isNull(), F.col("job_id").cast("string")).otherwise(F.col("company_name"))
    title = F.when(F.col("_known").isNull(), F.col("job_id").cast("string")).otherwise(casefold(F.col("title")))
    aggs = []
    for k in ks:
        cut = F.col("rank") <= k
        aggs += [
            F.size(F.collect_set(F.when(cut, F.struct(company.alias("v"))))).alias(f"companies_{k}"),
            F.size(F.collect_set(F.when(cut, F.struct(title.alias("v"))))).alias(f"titles_{k}"),
            F.count_if(cut).alias(f"rows_{k}"),
        ]
    return joined.groupBy(list_col).agg(*aggs)


def diversity_metrics(scored: DataFrame, jobs: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    ranked = rank_lists(scored, ["request_id"])
    per = diversity_per_list(ranked, jobs, "request_id", ks)
    aggs = []
    for k in ks:
        aggs += [
            F.avg(f"companies_{k}").alias(f"c{k}"),
            F.avg(f"titles_{k}").alias(f"t{k}"),
            F.avg(F.when(F.col(f"rows_{k}") > 0, F.col(f"companies_{k}") / F.col(f"rows_{k}"))).alias(f"r{k}"),
        ]
    wide = per.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"c{k}").alias("c"), F.col(f"t{k}").alias("t"),
                           F.col(f"r{k}").alias("r")) for k in ks])
    )
    return wide.select(stacked.alias("s")).select(
        F.col("s.k").cast("int").alias("k"),
        F.coalesce(F.col("s.c"), F.lit(0.0)).alias("mean_companies"),
        F.coalesce(F.col("s.t"), F.lit(0.0)).alias("mean_titles"),
        F.coalesce(F.col("s.r"), F.lit(0.0)).alias("mean_company_ratio"),
    )


def segment_metrics(scored_features: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """Metrics per segment; rows are filtered to the segment before ranking.

    ``scored_features`` needs ``request_id, job_id, score, label,
    user_interaction_count_30d, remote_compatible``.  Empty segments report zeros.
    """
    tags = F.array(
        F.lit("all"),
        F.when(F.col("user_interaction_count_30d") == 0, F.lit("cold_start")).otherwise(F.lit("engaged")),
        F.when(F.col("remote_compatible") >= 0.5, F.lit("remote_compatible")).otherwise(
            F.lit("remote_incompatible")
        ),
    )
    tagged = scored_features.select("request_id", "job_id", "score", "label", F.explode(tags).alias("segment"))
    means = list_metric_table(tagged, ["segment"], ks)
    spark = scored_features.sparkSession
    grid = spark.createDataFrame([(s, int(k)) for s in SEGMENTS for k in ks], "segment string, k int")
    return _zero_fill(grid.join(means, ["segment", "k"], "left"), ["rows", "requests", "recall", "ndcg", "mrr"]).select(
        "segment",
        "k",
        F.col("rows").cast("long").alias("rows"),
        F.col("requests").cast("long").alias("requests"),
        F.col("recall").cast("double").alias("recall"),
        F.col("ndcg").cast("double").alias("ndcg"),
        F.col("mrr").cast("double").alias("mrr"),
    )


def served_model_metrics(scored: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    return list_metric_table(scored, ["model_version"], ks).select(
        "model_version", "k", "requests", "recall", "ndcg", "mrr"
    )


# ---------------------------------------------------------------------------
# retrieval against users' own positives


def relevant_jobs(interactions: DataFrame, jobs: DataFrame) -> DataFrame:
    """``user_id, job_id``: distinct active jobs each user saved or applied to."""
    active = jobs.where(F.col("is_active")).select("job_id")
    return (
        valid_events(interactions, POSITIVE_EVENTS)
        .select("user_id", "job_id")
        .distinct()
        .join(active, "job_id", "left_semi")
    )


def _with_relevance(top: DataFrame, relevant: DataFrame) -> DataFrame:
    """Rows of ``top`` of users with relevant jobs, each with ``label`` (is the job one of them?) and ``relevant``, their number.

    A user's rows move once, as one list, and meet the user's relevant jobs there. They stay
    together, so that ranking or summing them by user moves nothing again.
    """
    wanted = relevant.groupBy("user_id").agg(F.count("*").alias("relevant"), F.collect_set("job_id").alias("_wanted"))
    rows = F.struct(*[c for c in top.columns if c not in ("user_id", "score")])
    lists = top.groupBy("user_id").agg(F.collect_list(rows).alias("_rows")).join(wanted, "user_id")
    label = F.coalesce(F.array_contains("_wanted", F.col("job_id")), F.lit(False)).cast("int")
    return lists.select("user_id", "relevant", "_wanted", F.inline("_rows")).withColumn("label", label).drop("_wanted")


def truth_set_metrics(top: DataFrame, relevant: DataFrame, k: int = 20, lists: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per user, or per list of a user: recall, NDCG and MRR against the full relevant set.

    Denominators count relevant jobs whether retrieved or not.  Users without
    a list (not eligible) or without relevant jobs are skipped.
    """
    hit = F.col("label") == 1
    joined = _with_relevance(top, relevant).groupBy(*lists).agg(
        F.first("relevant").alias("relevant"),
        F.count_if(hit & (F.col("rank") <= k)).alias("hits"),
        F.sum(F.when(hit & (F.col("rank") <= k), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("dcg"),
        F.coalesce(F.max(F.when(hit, 1.0 / F.col("rank"))), F.lit(0.0)).alias("mrr"),
    )
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("relevant"), F.lit(k)).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + 1.0 / F.log2(i.cast("double") + 1.0),
    )
    return joined.select(
        *lists,
        F.col("relevant").cast("long").alias("relevant"),
        (F.col("hits") / F.col("relevant")).alias("recall"),
        (F.col("dcg") / ideal).alias("ndcg"),
        F.col("mrr").cast("double").alias("mrr"),
    )


def ranked_list_labels(top: DataFrame, relevant: DataFrame) -> DataFrame:
    """Retrieved lists of users with relevant jobs, labelled by membership."""
    return _with_relevance(top, relevant).select("user_id", "job_id", "rank", "label")


def ranked_list_metrics(top: DataFrame, relevant: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """Per (user, k): recall, NDCG and MRR where only retrieved relevant jobs count."""
    labelled = ranked_list_labels(top, relevant)
    per = per_list_metrics(labelled, ["user_id"], ks)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"recall_{k}").alias("recall"),
                           F.col(f"ndcg_{k}").alias("ndcg")) for k in ks])
    )
    return per.select("user_id", "mrr", stacked.alias("s")).select(
        "user_id", F.col("s.k").cast("int").alias("k"), F.col("s.recall").alias("recall"),
        F.col("s.ndcg").alias("ndcg"), "mrr",
    )


def evaluate_retrieval(top: DataFrame, relevant: DataFrame, profiles: DataFrame, jobs: DataFrame,
                       n_active: int, ks=DEFAULT_KS) -> DataFrame:
    """Retrieval quality, coverage and diversity by work-preference segment, 6 decimals."""
    labelled = ranked_list_labels(top, relevant)
    per = per_list_metrics(labelled, ["user_id"], ks)
    shown = labelled.where(F.col("rank") <= max(ks))
    div = diversity_per_list(shown, jobs, "user_id", ks)
    pref = profiles.select(
        "user_id",
        F.concat(
            F.lit("remote_preference:"),
            F.when(F.col("remote_preference").isNull() | (F.col("remote_preference") == ""), F.lit("unknown"))
            .otherwise(F.col("remote_preference")),
        ).alias("pref_segment"),
    )
    cases = per.join(div, "user_id").join(pref, "user_id", "left").withColumn(
        "pref_segment", F.coalesce("pref_segment", F.lit("remote_preference:unknown"))
    )
    seg = cases.select("*", F.explode(F.array(F.lit("all"), F.col("pref_segment"))).alias("segment"))
    aggs = [F.count("*").alias("cases"), F.avg("mrr").alias("mrr")]
    for k in ks:
        aggs += [
            F.avg(f"recall_{k}").alias(f"recall_{k}"),
            F.avg(f"ndcg_{k}").alias(f"ndcg_{k}"),
            F.avg(f"companies_{k}").alias(f"companies_{k}"),
            F.avg(f"titles_{k}").alias(f"titles_{k}"),
        ]
    wide = seg.groupBy("segment").agg(*aggs)
    # distinct jobs in some top-k list per segment
    seg_users = seg.select("user_id", "segment")
    best = (
        shown.join(seg_users, "user_id")
        .groupBy("segment", "job_id")
        .agg(F.min("rank").alias("best_rank"))
        .groupBy("segment")
        .agg(*[F.count_if(F.col("best_rank") <= k).alias(f"cov_{k}") for k in ks])
    )
    wide = wide.join(best, "segment", "left").withColumn("n_active", F.lit(max(n_active, 1)))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"recall_{k}").alias("recall"),
                    F.col(f"ndcg_{k}").alias("ndcg"),
                    (F.col(f"cov_{k}") / F.col("n_active")).alias("coverage"),
                    F.col(f"companies_{k}").alias("mean_companies"),
                    F.col(f"titles_{k}").alias("mean_titles"),
                )
                for k in ks
            ]
        )
    )
    def r6(c):
        return F.bround(F.col(c).cast("double"), 6)

    return wide.select("segment", "cases", "mrr", stacked.alias("s")).select(
        "segment",
        F.col("s.k").cast("int").alias("k"),
        F.col("cases").cast("long").alias("cases"),
        r6("s.recall").alias("recall"),
        r6("s.ndcg").alias("ndcg"),
        r6("mrr").alias("mrr"),
        r6("s.coverage").alias("coverage"),
        r6("s.mean_companies").alias("mean_companies"),
        r6("s.mean_titles").alias("mean_titles"),
    )


# ---------------------------------------------------------------------------
# serving-log monitoring


def position_click_rates(requests: DataFrame, items: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per (model_version, position): impressions and click, save, apply rates."""
    ev = valid_events(interactions, ["click", "save", "apply"]).where(
        F.col("recommendation_request_id").isNotNull()
    )
    flags = ev.groupBy(F.col("recommendation_request_id").alias("request_id"), "job_id").agg(
        *[F.max(F.when(F.col("event_type") == t, 1).otherwise(0)).alias(t) for t in ["click", "save", "apply"]]
    )
    served = items.select("request_id", "job_id", "position").dropDuplicates(["request_id", "job_id"]).join(
        requests.select("request_id", "model_version"), "request_id"
    )
    joined = served.join(flags, ["request_id", "job_id"], "left")
    agg = joined.groupBy("model_version", "position").agg(
        F.count("*").alias("impressions"),
        *[F.sum(F.coalesce(F.col(t), F.lit(0))).alias(t) for t in ["click", "save", "apply"]],
    )
    return agg.select(
        "model_version",
        "position",
        "impressions",
        *[(F.col(t) / F.col("impressions")).alias(f"{t}_rate") for t in ["click", "save", "apply"]],
    )


def serving_funnel_daily(requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per (UTC day, model_version): requests and event counts by type."""
    req = requests.select("request_id", "model_version", F.to_date("created_at").alias("day"))
    per_req = req.groupBy("day", "model_version").agg(F.count("*").alias("requests"))
    types = ["impression", "click", "save", "apply", "dismiss"]
    ev = (
        valid_events(interactions)
        .where(F.col("recommendation_request_id").isNotNull())
        .groupBy(F.col("recommendation_request_id").alias("request_id"))
        .agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in types])
    )
    per_ev = ev.join(req, "request_id").groupBy("day", "model_version").agg(
        *[F.sum(t).alias(t) for t in types]
    )
    names = {"impression": "impressions", "click": "clicks", "save": "saves", "apply": "applies",
             "dismiss": "dismisses"}
    return per_req.join(per_ev, ["day", "model_version"], "left").select(
        "day",
        "model_version",
        "requests",
        *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(names[t]) for t in types],
    )


def champion_challenger(scored: DataFrame, requests: DataFrame, k: int = 20) -> DataFrame:
    """Each ranker version against the content fallback on the days both served.

    A day counts when both versions logged at least one request that day (as
    in the daily funnel, empty results included); the list metrics on those
    days average the requests that served items.  Everything is aggregated
    per (version, day) first, so the comparison joins two small tables.
    """
    ranked = rank_lists(scored, ["request_id"])
    per = per_list_metrics(ranked, ["request_id"], (k,))
    meta = requests.select("request_id", "model_version", F.to_date("created_at").alias("day"))
    served_days = meta.select("model_version", "day").distinct()
    daily = per.join(meta, "request_id").groupBy("model_version", "day").agg(
        F.count("*").alias("n"), F.sum(f"ndcg_{k}").alias("ndcg_sum"), F.sum("mrr").alias("mrr_sum")
    )
    content_days = served_days.where(F.col("model_version") == CONTENT_MODEL_VERSION).select("day")
    shared = served_days.where(F.col("model_version") != CONTENT_MODEL_VERSION).join(content_days, "day")
    content = daily.where(F.col("model_version") == CONTENT_MODEL_VERSION).select(
        "day", F.col("n").alias("cn"), F.col("ndcg_sum").alias("c_ndcg_sum"), F.col("mrr_sum").alias("c_mrr_sum")
    )
    both = shared.join(daily, ["model_version", "day"], "left").join(content, "day", "left")
    out = both.groupBy("model_version").agg(
        F.count("*").alias("days"),
        (F.sum("ndcg_sum") / F.sum("n")).alias("ndcg"),
        (F.sum("c_ndcg_sum") / F.sum("cn")).alias("content_ndcg"),
        (F.sum("mrr_sum") / F.sum("n")).alias("mrr"),
        (F.sum("c_mrr_sum") / F.sum("cn")).alias("content_mrr"),
    )
    return out.select(
        "model_version",
        F.col("days").cast("long").alias("days"),
        "ndcg",
        "content_ndcg",
        (F.col("ndcg") - F.col("content_ndcg")).alias("ndcg_diff"),
        "mrr",
        "content_mrr",
        (F.col("mrr") - F.col("content_mrr")).alias("mrr_diff"),
    )


# ---------------------------------------------------------------------------
# latency and reliability


def percentiles_from_counts(counts: DataFrame, group_cols: list[str], value: str,
                            ps=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact percentiles from ``(group, value, c)`` counts of non-NULL values.

    The p-percentile is the sorted value at zero-based index
    ``round_half_even((n - 1) p)``.  The running count per group is a window
    over the table of distinct values, which grows with the number of distinct
    values rather than rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy(*group_cols)))
    aggs = [F.first("n").alias("requests")]
    for p in ps:
        idx = F.bround((F.col("n") - 1).cast("double") * F.lit(p), 0)
        hit = (F.col("cum") - F.col("c") <= idx) & (idx < F.col("cum"))
        aggs.append(F.max(F.when(hit, F.col(value))).cast("int").alias(f"p{int(round(p * 100))}"))
    return cum.groupBy(*group_cols).agg(*aggs)


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """p50, p95, p99 of ``latency_ms`` for 'all' and each model version; 0 without values."""
    counts = (
        requests.where(F.col("latency_ms").isNotNull())
        .groupBy("model_version", "latency_ms")
        .agg(F.count("*").alias("c"))
    )
    by_version = counts.select(F.col("model_version").alias("group"), "latency_ms", "c")
    overall = counts.groupBy("latency_ms").agg(F.sum("c").alias("c")).select(
        F.lit("all").alias("group"), "latency_ms", "c"
    )
    stats = percentiles_from_counts(by_version.unionByName(overall), ["group"], "latency_ms")
    groups = requests.select(F.col("model_version").alias("group")).distinct().unionByName(
        requests.sparkSession.createDataFrame([("all",)], "group string")
    )
    return groups.join(stats, "group", "left").select(
        "group",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ["p50", "p95", "p99"]],
    )


def approx_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Latency percentiles per UTC day and model version for dashboards.

    Computed on distinct-value counts per group, which stays small for integer
    millisecond latencies however many requests there are, and is exact.
    """
    counts = (
        requests.where(F.col("latency_ms").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "model_version", "latency_ms")
        .agg(F.count("*").alias("c"))
    )
    return percentiles_from_counts(counts, ["day", "model_version"], "latency_ms").select(
        "day", "model_version", F.col("requests").cast("long").alias("requests"), "p50", "p95", "p99"
    )


def reliability_metrics(requests: DataFrame) -> DataFrame:
    agg = requests.agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("fallback_used")).alias("fallback_requests"),
        F.count_if(F.col("returned_count") == 0).alias("empty_results"),
    )
    return agg.select(
        F.col("requests").cast("long").alias("requests"),
        F.col("fallback_requests").cast("long").alias("fallback_requests"),
        F.when(F.col("requests") > 0, F.bround(F.col("fallback_requests") / F.col("requests"), 6))
        .otherwise(F.lit(0.0))
        .alias("fallback_rate"),
        F.col("empty_results").cast("long").alias("empty_results"),
    )


def approx_distinct_users_per_job(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per job over click, save and apply events."""
    ev = interactions.where(F.col("event_type").isin("click", "save", "apply"))
    return ev.groupBy("job_id").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))

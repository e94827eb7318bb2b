"""Topic modelling: density clusters on the neighbour graph, class-based TF-IDF
keywords, representative documents, labelling prompts and the published catalog.

Clustering follows the density idea (core points in dense neighbourhoods,
small groups and sparse points as outliers) on the k-nearest-neighbour graph
of the embeddings: a document is *core* when its k-th neighbour is at least
``min_sim`` similar; links between core documents that list each other (in
either direction) form topics as connected components, found by min-label
propagation with pointer jumping, one checkpoint per round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.functions.ids import with_dense_index
from presswork.operators.neighbours import block_pair_topk, top_k_neighbours
from presswork.session import materialize

TOPIC_MODEL = "enc-topic-v1"
MIN_TOPIC_SIZE = 5
MIN_CORE_SIMILARITY = 0.7
NEIGHBOURS = 4
DATED_BLOCK = 1 << 14  # articles of a date that meet in one task; the dates are compared side by side, so larger blocks leave enough tasks
MAX_ROUNDS = 60
KEYWORDS = 5
SAMPLES = 2
SAMPLE_CHARS = 200
OUTLIER_LABEL = "Assorted leftovers"
LABEL_TRIM = " \"'\n"


def latest_vectors(vectors: DataFrame, model: str) -> DataFrame:
    """(url, embedding): each url's latest vector of ``model`` (ties to the larger vector_id)."""
    best = (vectors.filter(F.col("model") == model)
            .groupBy("url").agg(F.max(F.struct("made_at", "vector_id", "embedding")).alias("b")))
    return best.select("url", F.col("b.embedding").alias("embedding"))


def topic_vectors(corpus: DataFrame, vectors: DataFrame, model: str = TOPIC_MODEL) -> DataFrame:
    """(doc_id, embedding) for corpus documents that have a vector of ``model``."""
    return corpus.select("doc_id", "url").join(latest_vectors(vectors, model), "url").select("doc_id", "embedding")


# ---------------------------------------------------------------- clustering

def core_documents(knn: DataFrame, k: int = NEIGHBOURS, min_sim: float = MIN_CORE_SIMILARITY) -> DataFrame:
    return knn.filter((F.col("rank") == k) & (F.col("similarity") >= min_sim)).select("doc_id")


def core_links(knn: DataFrame, core: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between core documents that list each other either way."""
    c1 = core.withColumnRenamed("doc_id", "src")
    c2 = core.withColumnRenamed("doc_id", "dst")
    e = (knn.select(F.col("doc_id").alias("src"), F.col("neighbour_id").alias("dst"))
         .join(c1, "src", "left_semi").join(c2, "dst", "left_semi"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, checkpoint_dir: str,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(doc_id, component): the smallest doc_id reachable from each node.

    Each round takes the minimum label over a node and its neighbours, then
    jumps each label to its own label's label; the result is written under
    ``checkpoint_dir`` and read back, which cuts the lineage. Rounds stop
    when no label changes; more than ``max_rounds`` rounds is an error, so
    the answer never depends on where iteration stopped.
    """
    spark = nodes.sparkSession
    labels = nodes.select("doc_id", F.col("doc_id").alias("label"))
    for i in range(max_rounds):
        via = links.join(labels.withColumnRenamed("doc_id", "dst"), "dst").select(
            F.col("src").alias("doc_id"), "label")
        hop = labels.unionByName(via).groupBy("doc_id").agg(F.min("label").alias("label"))
        jump = (hop.alias("a").join(hop.alias("b"), F.col("a.label") == F.col("b.doc_id"), "left")
                .select(F.col("a.doc_id").alias("doc_id"),
                        F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        path = f"{checkpoint_dir}/round-{i:03d}"
        jump.write.mode("overwrite").parquet(path)
        new = spark.read.parquet(path)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "doc_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def number_components(members: DataFrame, min_size: int = MIN_TOPIC_SIZE) -> DataFrame:
    """(component, topic_id): components of ``min_size`` or more, 0.. by size desc, ties smallest id."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    big = sizes.filter(F.col("size") >= min_size)
    return with_dense_index(big, [F.col("size").desc(), F.col("component").asc()], "topic_id").select(
        "component", F.col("topic_id").cast("int"))


def number_dated_components(members: DataFrame, min_size: int = MIN_TOPIC_SIZE) -> DataFrame:
    """(component, topic_id) as :func:`number_components`, but numbered from 0 on every snapshot_date of ``members``."""
    sizes = members.groupBy("snapshot_date", "component").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_size)
    numbered = with_dense_index(sizes, [F.col("snapshot_date"), F.col("size").desc(), F.col("component").asc()], "n")
    first = numbered.groupBy("snapshot_date").agg(F.min("n").alias("first_n"))  # one row per date
    return numbered.join(first, "snapshot_date").select("component", (F.col("n") - F.col("first_n")).cast("int").alias("topic_id"))


def core_components(knn: DataFrame, checkpoint_dir: str, k: int = NEIGHBOURS, min_sim: float = MIN_CORE_SIMILARITY) -> DataFrame:
    """(doc_id, component) of every core document: what linked core documents connect."""
    spark = knn.sparkSession
    core = core_documents(knn, k, min_sim)
    # The graph is read in every round: store the core links once.
    core_links(knn, core).write.mode("overwrite").parquet(f"{checkpoint_dir}/links")
    core.write.mode("overwrite").parquet(f"{checkpoint_dir}/core")
    return connected_components(spark.read.parquet(f"{checkpoint_dir}/core"),
                                spark.read.parquet(f"{checkpoint_dir}/links"), checkpoint_dir)


def cluster_topics(knn: DataFrame, checkpoint_dir: str, k: int = NEIGHBOURS,
                   min_sim: float = MIN_CORE_SIMILARITY, min_size: int = MIN_TOPIC_SIZE) -> DataFrame:
    """(doc_id, topic_id) for every document of the graph; outliers are -1."""
    docs = knn.select("doc_id").distinct()
    comps = core_components(knn, checkpoint_dir, k, min_sim)
    numbered = comps.join(number_components(comps, min_size), "component", "left")
    return (docs.join(numbered.select("doc_id", "topic_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("topic_id", F.lit(-1)).cast("int").alias("topic_id")))


def dated_topics(docs: DataFrame, vectors: DataFrame, path: str) -> DataFrame:
    """(snapshot_date, url, topic_id): the topics of every snapshot date, clustered by itself.

    ``docs`` has snapshot_date, doc_id (unique over all dates) and url; ``vectors`` are topic vectors by date. Neighbours are only
    sought within a date, so one graph holds the clusters of all dates, and the number of dates adds no jobs. An article with
    several documents on a date has the topic of the first. Articles without a vector are left out.
    """
    spark = docs.sparkSession
    latest = vectors.groupBy("snapshot_date", "url").agg(F.max(F.struct("made_at", "vector_id", "embedding")).alias("v"))
    placed = docs.join(latest, ["snapshot_date", "url"]).select("snapshot_date", "doc_id", F.col("v.embedding").alias("embedding"))
    placed.write.parquet(f"{path}/vectors")
    placed = spark.read.parquet(f"{path}/vectors")
    top_k_neighbours(block_pair_topk(placed, placed, NEIGHBOURS, ["snapshot_date"], DATED_BLOCK), NEIGHBOURS).write.parquet(f"{path}/knn")
    knn = spark.read.parquet(f"{path}/knn")
    comps = core_components(knn, f"{path}/components").join(docs.select("doc_id", "snapshot_date"), "doc_id")
    numbered = comps.join(number_dated_components(comps), "component").select("doc_id", "topic_id")
    clustered = docs.join(knn.select("doc_id").distinct(), "doc_id", "left_semi").join(numbered, "doc_id", "left")
    return (clustered.groupBy("snapshot_date", "url").agg(F.min_by(F.coalesce("topic_id", F.lit(-1)), "doc_id").alias("topic_id")))


def topic_stability(topics: DataFrame, dates: DataFrame) -> DataFrame:
    """How much of each topic stays together from one date to the next.

    ``topics`` is the result of :func:`dated_topics`, ``dates`` has every snapshot_date. Returns snapshot_date, topic_id, next_date, articles (of the
    topic), kept (of these, clustered on next_date too), together (the most kept articles in one topic of next_date) and share
    (together / kept, or null). Outliers form no topic; the last date has no rows.
    """
    following = dates.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_date")).filter("next_date is not null")  # one row per date
    now = topics.filter("topic_id != -1").join(following, "snapshot_date")
    then = topics.select(F.col("snapshot_date").alias("next_date"), "url", F.col("topic_id").alias("next_topic"))
    moves = now.join(then, ["next_date", "url"], "left").groupBy("snapshot_date", "next_date", "topic_id", "next_topic").agg(F.count(F.lit(1)).alias("n"))
    kept = F.coalesce(F.sum(F.when(F.col("next_topic").isNotNull(), F.col("n"))), F.lit(0))
    together = F.coalesce(F.max(F.when(F.col("next_topic") != -1, F.col("n"))), F.lit(0))
    return (moves.groupBy("snapshot_date", "topic_id", "next_date").agg(F.sum("n").alias("articles"), kept.alias("kept"), together.alias("together"))
            .withColumn("share", F.try_divide(F.col("together").cast("double"), F.col("kept").cast("double"))))


def topic_demand(articles: DataFrame, hits: DataFrame) -> DataFrame:
    """(topic_id, articles, requests, hits, first_hits, demand) from ``articles`` (url, topic_id) and search ``hits`` (request_id, url, rank).

    Hits are added up per URL and request first, so that a trending query's are few when topics are joined.
    The sums per topic are stored before the totals are taken from them, so ``hits`` are found once.
    """
    sizes = articles.groupBy("topic_id").agg(F.count(F.lit(1)).alias("articles"))
    per_request = (hits.groupBy("request_id", "url").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("rank") == 1).cast("bigint")).alias("first"))
                   .join(articles, "url").groupBy("topic_id", "request_id").agg(F.sum("n").alias("n"), F.sum("first").alias("first")))
    found = per_request.groupBy("topic_id").agg(F.count(F.lit(1)).alias("requests"), F.sum("n").alias("hits"), F.sum("first").alias("first_hits"))
    table = materialize(sizes.join(found, "topic_id", "left").na.fill(0))
    totals = table.agg(F.sum("hits").cast("double").alias("h"), F.sum("articles").cast("double").alias("a"))
    share = F.try_divide(F.col("hits").cast("double"), totals.select("h").scalar())
    return table.select("topic_id", "articles", "requests", "hits", "first_hits",
                        (share / (F.col("articles") / totals.select("a").scalar())).alias("demand"))


def project_2d(vectors: DataFrame, seed: int = 42) -> DataFrame:
    """(doc_id, x, y): the two principal components of the embeddings (distributed PCA)."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector, vector_to_array
    v = vectors.select("doc_id", array_to_vector("embedding").alias("features"))
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(v)
    out = model.transform(v).select("doc_id", vector_to_array("pc").alias("pc"))
    return out.select("doc_id", F.col("pc")[0].alias("x"), F.col("pc")[1].alias("y"))


# ---------------------------------------------------------------- keywords

def topic_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("topic_id").agg(F.count(F.lit(1)).alias("docs"))


def ascii_terms(col) -> F.Column:
    """Lower-cased words of 2+ characters after every non [a-z0-9 ] character became a space."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.regexp_replace(F.lower(c), "[^a-z0-9 ]", " ")
    return F.filter(F.split(cleaned, " "), lambda w: F.length(w) >= 2)


def document_terms(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(doc_id, term, tf): counts of a document's terms, stop words removed.

    The planner broadcasts the stop-word list while it is small.
    """
    words = docs.select("doc_id", F.explode(ascii_terms("full_text")).alias("term"))
    return (words.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def topic_term_counts(doc_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """(topic_id, term, tf) summed over the topic's documents; -1 is a topic here."""
    return (doc_terms.join(assignments.select("doc_id", "topic_id"), "doc_id")
            .groupBy("topic_id", "term").agg(F.sum("tf").cast("bigint").alias("tf")))


def term_factors(counts: DataFrame) -> DataFrame:
    """(term, g): ln(1 + A / f), f the term's count over all topics, A the truncated mean topic total."""
    totals = counts.groupBy("topic_id").agg(F.sum("tf").alias("total"))
    a = totals.agg(F.floor(F.avg("total"))).scalar()
    f = counts.groupBy("term").agg(F.sum("tf").alias("f"))
    return f.select("term", F.log(1.0 + a.cast("double") / F.col("f")).alias("g"))


def topic_weights(counts: DataFrame) -> DataFrame:
    """(topic_id, term, weight): (tf / topic_total) * ln(1 + A / f)."""
    totals = counts.groupBy("topic_id").agg(F.sum("tf").alias("total"))
    return (counts.join(totals, "topic_id").join(term_factors(counts), "term")
            .select("topic_id", "term", (F.col("tf") / F.col("total") * F.col("g")).alias("weight")))


def topic_keywords(counts: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """(topic_id, rank, term, weight): the ``n`` best terms per topic, -1 excluded."""
    w = Window.partitionBy("topic_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    return (topic_weights(counts).withColumn("weight", F.round("weight", 6))
            .filter(F.col("topic_id") != -1)
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("topic_id").cast("int"), F.col("rank").cast("int"), "term", "weight"))


def representative_docs(doc_terms: DataFrame, assignments: DataFrame, counts: DataFrame,
                        n: int = SAMPLES) -> DataFrame:
    """(topic_id, rank, doc_id, cosine): documents closest to their topic's term profile."""
    g = term_factors(counts)
    tw = topic_weights(counts).filter(F.col("topic_id") != -1)
    t_norm = tw.groupBy("topic_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("tn"))
    dw = (doc_terms.join(assignments.filter(F.col("topic_id") != -1), "doc_id").join(g, "term")
          .select("doc_id", "topic_id", "term", (F.col("tf") * F.col("g")).alias("dw")))
    d_norm = dw.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("dw") ** 2)).alias("dn"))
    dots = (dw.join(tw, ["topic_id", "term"])
            .groupBy("topic_id", "doc_id").agg(F.sum(F.col("dw") * F.col("weight")).alias("dot")))
    cos = (dots.join(d_norm, "doc_id").join(t_norm, "topic_id")
           .select("topic_id", "doc_id", (F.col("dot") / (F.col("dn") * F.col("tn"))).alias("cosine")))
    w = Window.partitionBy("topic_id").orderBy(F.col("cosine").desc(), F.col("doc_id").asc())
    return (cos.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("topic_id").cast("int"), F.col("rank").cast("int"), "doc_id", "cosine"))


def topic_prompts(keywords: DataFrame, reps: DataFrame, docs: DataFrame, templates: DataFrame,
                  route: str = "topic_label") -> DataFrame:
    """(topic_id, keywords, prompt): keyword list and sample lines filled into the labelling template."""
    from presswork.operators.rag import fill_template
    kw = keywords.groupBy("topic_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]),
                     ", ").alias("keywords"))
    samples = (reps.join(docs.select("doc_id", "full_text"), "doc_id")
               .select("topic_id", "rank",
                       F.concat(F.lit("- "), F.substring("full_text", 1, SAMPLE_CHARS), F.lit("...")).alias("line"))
               .groupBy("topic_id").agg(
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))),
                                            lambda s: s["line"]), "\n").alias("samples")))
    tpl = templates.filter(F.col("route") == route)
    user_template = tpl.select("user_template").scalar()
    system_text = tpl.select("system_text").scalar()
    return (kw.join(samples, "topic_id", "left")
            .select("topic_id", "keywords",
                    fill_template(user_template, F.col("keywords"), F.coalesce("samples", F.lit(""))).alias("prompt"),
                    system_text.alias("system_text")))


def label_topics(prompts: DataFrame, client: Callable, outlier: bool = True) -> DataFrame:
    """(topic_id, label, error): the model's label, trimmed, or a fallback naming the topic."""
    from presswork.operators.rag import generate
    msgs = prompts.select("topic_id", F.array(
        F.struct(F.lit("system").alias("role"), F.col("system_text").alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"))
    out = generate(msgs, client)
    label = F.nullif(F.btrim(F.col("response"), F.lit(LABEL_TRIM)), F.lit(""))
    labelled = out.select(
        F.col("topic_id").cast("int"),
        F.coalesce(label, F.concat(F.lit("Topic "), F.col("topic_id").cast("string"),
                                   F.lit(": a story still looking for its headline"))).alias("label"),
        "error")
    if outlier:
        spark = prompts.sparkSession
        labelled = labelled.unionByName(spark.createDataFrame(
            [(-1, OUTLIER_LABEL, None)], "topic_id int, label string, error string"))
    return labelled


# ---------------------------------------------------------------- catalog

def topic_catalog(docs: DataFrame, assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """(topic, articles, count): per label, articles (headline, url) in doc_id order; outliers dropped.

    Topics whose labels are equal merge into one entry.
    """
    labelled = (assignments.filter(F.col("topic_id") != -1)
                .join(labels.select("topic_id", "label"), "topic_id")
                .join(docs.select("doc_id", "headline", "url"), "doc_id"))
    return (labelled.groupBy(F.col("label").alias("topic"))
            .agg(F.array_sort(F.collect_list(F.struct("doc_id", "headline", "url"))).alias("a"),
                 F.count(F.lit(1)).alias("count"))
            .select("topic", F.transform("a", lambda s: F.struct(s["headline"].alias("headline"),
                                                                 s["url"].alias("url"))).alias("articles"),
                    "count"))


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """(topic, pos, term, definition, headline, url) for display."""
    has_colon = F.instr("topic", ":") > 0
    term = F.when(has_colon, text.strip(F.substring_index("topic", ":", 1))).otherwise(text.strip("topic"))
    definition = F.when(has_colon, text.strip(F.expr("substring(topic, instr(topic, ':') + 1)"))).otherwise(F.lit(""))
    e = catalog.select("topic", term.alias("term"), definition.alias("definition"),
                       F.posexplode("articles").alias("pos", "a"))
    h = F.col("a.headline")
    clean = F.when(h.isNull() | (h == "") | (F.lower(h) == "n/a"), F.lit("Untitled")).otherwise(h)
    return e.select("topic", F.col("pos").cast("int"), "term", "definition", clean.alias("headline"),
                    F.col("a.url").alias("url"))

"""Telling clean documents from bad ones by their text and by where they come from.

A logistic regression on words and on the shape of the text gives each document's
own evidence. Sites and sections of sites then serve as priors: the mean verdict
on their documents, shrunk towards that of the next wider group by a weight that
the data decide. A site with few documents thus counts like the average one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder, shared_folder

#: Labelled documents that the classifier learns from; more are not needed for its words.
TRAINING_ROWS = 20_000
VOCABULARY = 20_000
#: Documents with this posterior probability of being bad, or more, are rejected.
REJECT_AT = 0.4

_SHAPE = ("capitals", "symbols", "repeats", "few_words")


def _features(docs: DataFrame) -> DataFrame:
    """``words`` in lower case, and shares that describe a text's shape."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    per_token = F.greatest(F.size("tokens"), F.lit(1))
    repeats = F.expr("aggregate(tokens, struct('' as last, 0 as n), (s, t) -> struct(t as last, s.n + int(t = s.last) as n), s -> s.n)")
    return (
        docs.withColumns({"tokens": tokens, "words": F.split(F.lower(text), r"[^\p{L}]+")})
        .withColumns(
            {
                "capitals": F.least(F.regexp_count(text, F.lit(r"\p{Lu}{2}")) / per_token, F.lit(1.0)),
                "symbols": F.least(F.regexp_count(text, F.lit(r"[#$%&*|!@^~<>=+_{}\\]")) / per_token, F.lit(1.0)),
                "repeats": repeats / per_token,
                "few_words": 1 / per_token,
            }
        )
        .drop("tokens")
    )


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Fit the document classifier on up to ``training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``bad`` (0 or 1); which rows are used depends on their
    ids alone. Rows without an id or a label are not used. The model knows the
    ``VOCABULARY`` most frequent words. Where no document is labelled, or all labels are
    alike, there is nothing to learn: the result is None, and ``judge`` keeps every document.

    The model is saved and loaded again: a fresh one carries its training summary,
    which ties it to the session and can keep scoring tasks from being sent out.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    folder = run_folder(spark, "quality")
    chosen = labels.where("doc_id is not null and bad is not null").groupBy("doc_id").agg(F.max("bad").alias("bad"))
    chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).coalesce(1).write.parquet(f"{folder}/labels")
    labelled = docs.select("doc_id", "text").join(spark.read.parquet(f"{folder}/labels"), "doc_id")
    # A word that no text has keeps the vocabulary from being empty.
    words = F.array_append("words", F.lit(" ")).alias("words")
    _features(labelled).select(words, *_SHAPE, F.col("bad").cast("double").alias("label")).write.parquet(f"{folder}/training")
    training = spark.read.parquet(f"{folder}/training")
    kinds, rows = training.agg(F.count_distinct("label"), F.count("*")).first()
    if kinds < 2:
        return None
    steps = [
        CountVectorizer(inputCol="words", outputCol="counts", binary=True, vocabSize=VOCABULARY, minDF=min(5, rows)),
        VectorAssembler(inputCols=["counts", *_SHAPE], outputCol="features"),
        LogisticRegression(regParam=0.002, elasticNetParam=1.0, maxIter=60, probabilityCol="probability"),
    ]
    Pipeline(stages=steps).fit(training).write().save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def _logit(p: Column | str) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.ln(p / (1 - p))


def _shrunk(groups: DataFrame, keys: list[str], prior: str, name: str) -> DataFrame:
    """Posterior mean of each group, from its sums and its prior mean.

    The prior's weight in documents follows from how much the groups differ
    beyond what chance gives for their sizes (the method of moments).
    """
    mean = F.col("total") / F.col("n")
    spread = groups.agg(
        F.sum(F.col("n") * (mean - F.col(prior)) ** 2).alias("between"),
        F.sum("squares").alias("squares"),
        F.sum(mean * F.col("total")).alias("explained"),
        F.sum("n").alias("rows"),
        F.count("*").alias("groups"),
        F.avg(F.col(prior) * (1 - F.col(prior))).alias("chance"),
    ).first()
    within = (spread.squares - spread.explained) / max(spread.rows - spread.groups, 1) if spread.rows else 0
    variance = (spread.between - spread.groups * within) / spread.rows if spread.rows else 0
    # Between the weight of one document and none of the groups mattering at all.
    weight = min(max(spread.chance / variance - 1, 1.0), 1e6) if variance and variance > 0 else 1e6
    return groups.select(*keys, ((F.col("total") + weight * F.col(prior)) / (F.col("n") + weight)).alias(name))


def judge(docs: DataFrame, model: PipelineModel | None, host: str = "source", path: str = "lang", reject_at: float = REJECT_AT) -> DataFrame:
    """The verdict on every document, from its text and its site.

    ``host`` and ``path`` are columns that name a document's site and its section;
    null is a value like any other. Returns ``doc_id``, ``p_text`` (bad by the text alone),
    ``p_host`` and ``p_path`` (share of bad documents there, shrunk), ``p_bad`` (all
    together) and ``kept`` (whether that is below ``reject_at``), one row per input row.
    Null and empty texts are judged as texts without words. Without a model nothing
    speaks against any document: all probabilities are 0.
    """
    if model is None:
        nothing = (F.lit(0.0).alias(c) for c in ("p_text", "p_host", "p_path", "p_bad"))
        return docs.select("doc_id", *nothing, F.lit(reject_at > 0).alias("kept"))
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    scored = model.transform(_features(docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))))
    scored.select("doc_id", "host", "path", vector_to_array("probability")[1].alias("p_text")).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    sums = (F.sum("p_text").alias("total"), F.sum(F.col("p_text") ** 2).alias("squares"), F.count("*").alias("n"))
    prior = scored.agg(F.avg("p_text")).first()[0] or 0.5
    hosts = _shrunk(scored.groupBy("host").agg(*sums).withColumn("p_all", F.lit(prior)), ["host"], "p_all", "p_host")
    hosts.write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts").withColumnRenamed("host", "of_host")
    sections = scored.groupBy("host", "path").agg(*sums).join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    _shrunk(sections, ["host", "path", "p_host"], "p_host", "p_path").write.parquet(f"{folder}/sections")
    sections = spark.read.parquet(f"{folder}/sections").withColumnsRenamed({"host": "of_host", "path": "of_path"})
    joined = scored.join(
        sections, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    )
    # The text's evidence is free of the prior it was learned with; the section's takes its place.
    evidence = _logit("p_text") - _logit(F.lit(prior)) + _logit("p_path")
    p_bad = 1 / (1 + F.exp(-evidence))
    return joined.select("doc_id", "p_text", "p_host", "p_path", p_bad.alias("p_bad"), (p_bad < reject_at).alias("kept"))


def bad_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled as of low quality or as toxic are bad, all other labelled ones are not."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return labels.select("doc_id", bad.cast("int").alias("bad"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The verdict on all documents, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return judge(docs, train(docs, bad_labels(read_table(spark, tables_dir, "labels"))))

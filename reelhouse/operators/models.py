"""Models learned from the movie feed with Spark ML.

* Genre tagging: multinomial Naive Bayes over hashed words of title and overview, trained
  on one (movie, genre) example per tagged genre; a movie is tagged with every genre whose
  posterior reaches a threshold chosen on a validation slice of the training ids.
* Original language: multinomial logistic regression over hashed binary tokens of the
  titles: words by position, the case pattern, character n-grams with word boundaries
  (Latin script), the writing systems present, and whether the original title equals
  the title.
* Popularity forecast: linear regression of the log change from a movie's previous
  record, from features of its earlier records only (last level, last change, age, gap).

Features are computed with native expressions and the estimators train on the executors;
nothing is collected but the fitted coefficients. Training examples are kept (memory and
disk) because fitting, threshold selection and scoring each read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import terms

HASH_FEATURES = 1 << 16
# Titles are short: a smaller hashed space keeps the multinomial model light.
TITLE_FEATURES = 1 << 14
# Any character outside the Latin blocks.
NON_LATIN = r"[^\x00-\x{024F}]"
# Writing systems that tell languages apart even for words never seen in training.
SCRIPT_PATTERNS = (
    ("han", r"\p{IsHan}"),
    ("kana", r"[\p{IsHiragana}\p{IsKatakana}]"),
    ("hangul", r"\p{IsHangul}"),
    ("devanagari", r"\p{IsDevanagari}"),
    ("accented_latin", r"[\u00C0-\u024F]"),
)
THRESHOLDS = (0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5)


def _non_empty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def is_test_id(id_col="id"):
    """Held-out ids: those divisible by 5."""
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def micro_f1(predicted_and_true: DataFrame) -> float:
    """Micro-averaged F1 of `predicted` against `truth` (both arrays of labels)."""
    counts = predicted_and_true.select(
        F.size(F.array_intersect("predicted", "truth")).alias("tp"),
        F.size("predicted").alias("np"),
        F.size("truth").alias("nt"),
    ).agg(F.sum("tp"), F.sum("np"), F.sum("nt")).first()
    tp, n_pred, n_true = (float(v or 0) for v in counts)
    return 0.0 if tp == 0 else 2 * tp / (n_pred + n_true)


def _genre_examples(current: DataFrame) -> DataFrame:
    tagged = current.where((F.size(F.filter("genres", lambda g: g.isNotNull())) > 0) & _non_empty("overview"))
    return tagged.select(
        "id",
        F.concat(terms(F.coalesce("title", F.lit(""))), terms(F.col("overview"))).alias("words"),
        F.array_distinct(F.filter("genres", lambda g: g.isNotNull())).alias("truth"),
    )


def best_threshold(scored: DataFrame, labels: list[str]) -> float:
    """The threshold with the highest micro-averaged F1, all thresholds scored in one pass."""
    sums = []
    for k, t in enumerate(THRESHOLDS):
        predicted = _predicted_genres(labels, t)
        sums += [
            F.sum(F.size(F.array_intersect(predicted, "truth"))).alias(f"tp{k}"),
            F.sum(F.size(predicted) + F.size("truth")).alias(f"n{k}"),
        ]
    row = scored.agg(*sums).first()
    f1 = [2 * (row[f"tp{k}"] or 0) / row[f"n{k}"] if row[f"n{k}"] else 0.0 for k in range(len(THRESHOLDS))]
    return THRESHOLDS[max(range(len(THRESHOLDS)), key=lambda k: f1[k])]


def _predicted_genres(labels: list[str], threshold: float) -> F.Column:
    label_ids = F.array(*[F.lit(int(v)) for v in labels])
    probs = vector_to_array("probability")
    top = F.array_max(probs)
    chosen = F.filter(
        F.transform(F.sequence(F.lit(0), F.size(probs) - 1), lambda i: F.struct(i.alias("i"), probs[i].alias("p"))),
        lambda e: (e["p"] >= threshold) | (e["p"] == top),
    )
    return F.transform(chosen, lambda e: F.element_at(label_ids, e["i"] + 1))


def _predict_sets(model_df: DataFrame, labels: list[str], threshold: float) -> DataFrame:
    return model_df.withColumn("predicted", _predicted_genres(labels, threshold))


def genre_tagging(current: DataFrame) -> tuple[DataFrame, Callable[[], dict]]:
    """Predicted genre sets for held-out ids, and a function that computes quality figures on them."""
    examples = _genre_examples(current).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = examples.where(~is_test_id()), examples.where(is_test_id())
    pairs = train.select("id", "words", F.explode("truth").alias("genre")).withColumn("genre", F.col("genre").cast("string"))
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(pairs)
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES)
    validation = F.pmod(F.col("id"), F.lit(7)) == 0
    fit_pairs = indexer.transform(pairs)
    probe = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(hashing.transform(fit_pairs.where(~validation)))
    held = hashing.transform(train.where(validation))
    best = best_threshold(probe.transform(held), indexer.labels)
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(hashing.transform(fit_pairs))
    predicted = _predict_sets(model.transform(hashing.transform(test)), indexer.labels, best)
    most_frequent = int(indexer.labels[0])

    def quality() -> dict:
        always_one = test.withColumn("predicted", F.array(F.lit(most_frequent).cast("bigint")))
        return {"threshold": best, "f1": micro_f1(predicted), "baseline_f1": micro_f1(always_one)}

    result = predicted.select("id", F.col("predicted").cast("array<bigint>").alias("predicted"))
    return result, quality


def _title_features(current: DataFrame) -> DataFrame:
    """Tokens describing the titles: words by position, case pattern, character n-grams.

    Original titles of translated movies mix one native word with English words, so the
    first word, whether later words are lower case, accented or non-Latin characters
    (character n-grams with word boundaries), and whether the original title equals the
    title all carry the language.
    """
    original = F.trim(F.coalesce(F.col("original_title"), F.lit("")))
    title = F.trim(F.coalesce(F.col("title"), F.lit("")))
    words = F.filter(F.split(original, r"\s+"), lambda w: w != "")
    lowered = F.transform(words, lambda w: F.lower(w))
    padded = F.concat(F.lit(" "), F.lower(original), F.lit(" "))
    chars = F.split(padded, "")

    def grams(n):
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(1))),
            lambda i: F.concat(F.lit(f"{n}:"), F.array_join(F.slice(chars, i, n), "")),
        )

    later_lower = F.exists(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w: (w == F.lower(w)) & (w != F.upper(w)))
    scripts = [
        F.when(original.rlike(pattern), F.lit(f"__script_{name}__")).otherwise(F.lit("__script_none__"))
        for name, pattern in SCRIPT_PATTERNS
    ]
    shape = F.array(
        *scripts,
        F.when(original == "", F.lit("__no_original__"))
        .when(F.lower(original) == F.lower(title), F.lit("__same_title__"))
        .otherwise(F.lit("__translated__")),
        F.when(later_lower, F.lit("__lower_tail__")).otherwise(F.lit("__title_case__")),
        F.concat(F.lit("__words_"), F.size(words).cast("string")),
    )
    tokens = F.concat(
        F.transform(F.slice(lowered, 1, 1), lambda w: F.concat(F.lit("first:"), w)),
        F.transform(lowered, lambda w: F.concat(F.lit("o:"), w)),
        grams(1),
        grams(2),
        grams(3),
        F.transform(terms(title), lambda w: F.concat(F.lit("t:"), w)),
        shape,
    )
    # Words and character n-grams in non-Latin scripts are too sparse to learn from (and
    # shared between languages written with the same characters); their script tokens
    # carry them instead, so a title of unseen words still reaches its language.
    latin_evidence = F.filter(tokens, lambda t: ~(t.rlike(r"^([123]|o|first):") & t.rlike(NON_LATIN)))
    return current.select("id", "language", latin_evidence.alias("words"))


def original_language(current: DataFrame) -> tuple[DataFrame, Callable[[], dict]]:
    """Predicted language code for held-out ids, and a function that computes accuracy figures on them."""
    examples = _title_features(current.where(_non_empty("language"))).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = examples.where(~is_test_id()), examples.where(is_test_id())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="language", outputCol="label"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=TITLE_FEATURES, binary=True),
            LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=30),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    label_array = F.array(*[F.lit(v) for v in labels])
    scored = model.stages[2].transform(model.stages[1].transform(test))
    predicted = scored.withColumn("predicted", F.element_at(label_array, F.col("prediction").cast("int") + 1))

    def quality() -> dict:
        hits = [(F.col("predicted") == F.col("language")).cast("double"), (F.col("language") == F.lit(labels[0])).cast("double")]
        accuracy, baseline = predicted.agg(*map(F.avg, hits)).first()
        return {"accuracy": accuracy, "baseline_accuracy": baseline}

    return predicted.select("id", "predicted"), quality


def forecast_features(records: DataFrame) -> DataFrame:
    """Per (id, day) record with non-null popularity: features from the id's earlier records.

    Popularity decays week by week with noise that is close to independent between
    snapshots, so besides the last level the features carry the average of all earlier
    levels (in log space) and how many weeks ago that average sits. A non-positive
    popularity has no log; such records give no training target.
    """
    series = records.where(F.col("popularity").isNotNull())
    by_id = Window.partitionBy("id").orderBy("snapshot_date")
    earlier = by_id.rowsBetween(Window.unboundedPreceding, -1)
    log_pop = F.when(F.col("popularity") > 0, F.log(F.col("popularity")))
    first_day = F.min("snapshot_date").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = series.select(
        "id",
        "snapshot_date",
        "popularity",
        log_pop.alias("log_pop"),
        (F.datediff(F.col("snapshot_date"), first_day) / 7.0).alias("age_weeks"),
    )
    feats = staged.select(
        "id",
        "snapshot_date",
        "popularity",
        F.lag("popularity", 1).over(by_id).alias("prev_popularity"),
        F.lag("log_pop", 1).over(by_id).alias("prev_log"),
        F.avg("log_pop").over(earlier).alias("mean_log"),
        (F.col("age_weeks") - F.avg("age_weeks").over(earlier)).alias("weeks_since_mean"),
        (F.col("age_weeks") - F.lag("age_weeks", 1).over(by_id)).alias("gap_weeks"),
        (1.0 / F.count("log_pop").over(earlier)).alias("inv_history"),
        "log_pop",
    )
    return feats.where(F.col("prev_popularity").isNotNull()).select(
        "*",
        (F.col("prev_log") - F.col("mean_log")).alias("last_vs_mean"),
        ((F.col("prev_log") - F.col("mean_log")) * F.col("inv_history")).alias("last_vs_mean_short"),
        (F.col("log_pop") - F.col("prev_log")).alias("target"),
    )


FORECAST_INPUTS = ("last_vs_mean", "last_vs_mean_short", "weeks_since_mean", "gap_weeks", "inv_history")


def popularity_forecast(records: DataFrame, movie_pages: DataFrame, test_days: int = 8) -> tuple[DataFrame, Callable[[], dict]]:
    """Forecast of each test target's popularity from the id's earlier records.

    Test targets are the records of the last `test_days` snapshot days; the model is fit
    on the targets of earlier days only.
    """
    days = [r.snapshot_date for r in movie_pages.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(test_days).collect()]
    cutoff = min(days)
    feats = forecast_features(records).persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=list(FORECAST_INPUTS), outputCol="features")
    usable = F.col("target").isNotNull()
    train = assembler.transform(feats.where((F.col("snapshot_date") < F.lit(cutoff)) & usable))
    test = feats.where(F.col("snapshot_date") >= F.lit(cutoff))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.01, elasticNetParam=0.0).fit(train)
    modelled = model.transform(assembler.transform(test.fillna(0.0, subset=list(FORECAST_INPUTS))))
    forecast = modelled.withColumn(
        "forecast",
        F.when(F.col("prev_popularity") > 0, F.col("prev_popularity") * F.exp("prediction")).otherwise(F.col("prev_popularity")),
    )

    def quality() -> dict:
        model_error = F.abs(F.col("forecast") - F.col("popularity")) / F.col("popularity")
        last_error = F.abs(F.col("prev_popularity") - F.col("popularity")) / F.col("popularity")
        errors = forecast.agg(F.median(model_error), F.median(last_error)).first()
        return {"median_error": errors[0], "baseline_median_error": errors[1]}

    return forecast.select("id", "snapshot_date", "forecast"), quality

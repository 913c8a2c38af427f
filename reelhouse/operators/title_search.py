"""Current titles of both feeds as search documents, and ranked text search over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.fallbacks import image_fallback, popularity_fallback
from reelhouse.functions.text import terms
from reelhouse.operators.catalog_reports import join_small
from reelhouse.operators.movie_history import top_k_with_ties

TITLE_FIELDS = ("title", "release_date", "overview", "popularity", "image", "language", "genres", "last_listed")


def _named_genres(movies: DataFrame, genre_list: DataFrame) -> DataFrame:
    """(id, names): the names of each movie's genres in the order of the ids."""
    trimmed = F.regexp_replace("name", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    names = genre_list.where("name is not null").groupBy("genre_id").agg(F.min(trimmed).alias("name"))
    tagged = movies.select("id", F.posexplode("genres").alias("place", "genre_id"))
    named = join_small(tagged, names, "genre_id").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("named"))
    return named.select("id", F.col("named.name").alias("names"))


def title_documents(current_movies: DataFrame, entries: DataFrame, genre_list: DataFrame) -> DataFrame:
    """One row per movie and per show, with `doc_id` such as 'show:45'.

    Movies come as the current-title table holds them. A show's row is its latest listing, as
    in the show profiles. Genre ids without a name are dropped.
    """
    names = current_movies.join(_named_genres(current_movies, genre_list), "id", "left")
    no_names = F.array().cast("array<string>")
    movies = names.withColumn("genres", F.when(F.col("genres").isNotNull(), F.coalesce("names", no_names))).withColumn("last_listed", F.col("last_seen"))

    show = F.col("show")
    listing = F.struct(
        "snapshot_date", show["updated"].alias("updated"), "id", show["weight"].alias("weight"), show["rating"]["average"].alias("rating"), "show"
    )
    latest = entries.where(show["id"].isNotNull()).groupBy(show["id"].alias("id")).agg(F.max(listing).alias("l"))
    show = F.col("l.show")
    shows = latest.select(
        "id",
        show["name"].alias("title"), show["premiered"].alias("release_date"), show["summary"].alias("overview"),
        popularity_fallback(show["rating"]["average"], show["weight"]).alias("popularity"), image_fallback(show["image"]).alias("image"),
        show["language"].alias("language"), show["genres"].alias("genres"), F.col("l.snapshot_date").alias("last_listed"),
    )

    def documents(kind: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.concat(F.lit(f"{kind}:"), "id").alias("doc_id"), F.lit(kind).alias("kind"), "id", *TITLE_FIELDS)

    return documents("movie", movies).unionByName(documents("show", shows))


def inverted_index(documents: DataFrame) -> DataFrame:
    """(term, doc_id, n_terms, n_in_document): how often each document has each of its terms.

    `n_terms` is the document's length: the terms of its title and overview, repeats counted.
    """
    none = F.array().cast("array<string>")
    words = F.concat(F.coalesce(terms(F.col("title")), none), F.coalesce(terms(F.col("overview")), none))
    postings = documents.select("doc_id", words.alias("words")).select("doc_id", F.size("words").alias("n_terms"), F.explode("words").alias("term"))
    return postings.groupBy("term", "doc_id", "n_terms").agg(F.count("*").alias("n_in_document"))


def search_titles(documents: DataFrame, index: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The best k documents of every search text by BM25 score, ties at the cut included.

    Scores that differ by rounding only count as equal. Documents without any of a search's
    terms are no result. One pass over the index serves all searches.
    """
    spark = documents.sparkSession
    n_documents = documents.count()
    total = index.select("doc_id", "n_terms").distinct().agg(F.sum("n_terms")).first()[0] or 0
    mean = max(total, 1) / max(n_documents, 1)
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(terms(F.col("search")))).alias("term"))
    found = join_small(index, asked.select("term").distinct(), "term", "left_semi")
    holders = found.groupBy("term").agg(F.count("*").alias("n_documents"))
    rarity = F.log(1 + (n_documents - F.col("n_documents") + 0.5) / (F.col("n_documents") + 0.5))
    weighted = join_small(asked, holders, "term").select("search", "term", rarity.alias("rarity"))
    matches = join_small(found, weighted, "term").withColumn("score", F.col("rarity") * _saturated(mean))
    # Adding up in the order of the scores gives documents with equal parts equal sums.
    parts = F.aggregate(F.sort_array(F.collect_list("score")), F.lit(0.0), lambda total, part: total + part)
    scored = matches.groupBy("search", "doc_id").agg(parts.alias("score")).withColumn("rounded", F.round("score", 9))
    best = top_k_with_ties(scored, "search", "rounded", k, key="doc_id")
    titles = documents.select("doc_id", "title")
    return best.join(titles, "doc_id").select("search", "doc_id", "title", "score", F.col("rank").cast("long").alias("rank"))


def _saturated(mean: float) -> Column:
    """How much a term's count in a document weighs, less so in long documents."""
    count = F.col("n_in_document")
    return count / (count + 1.2 * (0.25 + 0.75 * F.col("n_terms") / F.lit(mean)))

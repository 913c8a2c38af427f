"""Movies and TV shows that carry the same title across the two feeds.

A franchise or an adaptation usually keeps its name: the movie's title or original title
and the show's name agree once case, punctuation and a trailing sequel marker (a number,
a Roman numeral, "part N") are ignored. Both feeds are reduced to one row per id and key and
matched by an equi-join on the key.

Every pair is returned. One Latin-script word ("future", "home") can name unrelated works, so
each pair says what speaks for it: how many works bear the title, the years between them,
the genres they share and whether the language is the same. `evidence` adds these up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import NON_WORD_RUN, jaccard
from reelhouse.operators.catalog_reports import join_small

SEQUEL_SUFFIX = r"\s+(part\s+)?([0-9]+|[ivx]+)$"
# Movies have language codes, shows have English names.
LANGUAGES = {
    "af": "Afrikaans", "ar": "Arabic", "az": "Azerbaijani", "be": "Belarusian", "bg": "Bulgarian", "bn": "Bengali", "bs": "Bosnian",
    "ca": "Catalan", "cn": "Chinese", "cs": "Czech", "cy": "Welsh", "da": "Danish", "de": "German", "el": "Greek", "en": "English",
    "es": "Spanish", "et": "Estonian", "eu": "Basque", "fa": "Persian", "fi": "Finnish", "fr": "French", "ga": "Irish", "gd": "Scottish Gaelic",
    "gl": "Galician", "gu": "Gujarati", "he": "Hebrew", "hi": "Hindi", "hr": "Croatian", "hu": "Hungarian", "hy": "Armenian", "id": "Indonesian",
    "is": "Icelandic", "it": "Italian", "ja": "Japanese", "ka": "Georgian", "kk": "Kazakh", "kn": "Kannada", "ko": "Korean", "lb": "Luxembourgish",
    "lt": "Lithuanian", "lv": "Latvian", "ml": "Malayalam", "mn": "Mongolian", "mr": "Marathi", "ms": "Malay", "nb": "Norwegian", "nl": "Dutch",
    "no": "Norwegian", "pa": "Panjabi", "pl": "Polish", "pt": "Portuguese", "ro": "Romanian", "ru": "Russian", "sk": "Slovak", "sl": "Slovenian",
    "sq": "Albanian", "sr": "Serbian", "sv": "Swedish", "ta": "Tamil", "te": "Telugu", "th": "Thai", "tl": "Tagalog", "tr": "Turkish",
    "uk": "Ukrainian", "ur": "Urdu", "uz": "Uzbek", "vi": "Vietnamese", "zh": "Chinese",
}


def _spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), NON_WORD_RUN, " "))


def title_key(text: Column) -> Column:
    """Lower case, punctuation to single spaces, trailing sequel marker removed."""
    return F.trim(F.regexp_replace(_spaced(text), SEQUEL_SUFFIX, ""))


def _distinctive(key: Column) -> Column:
    several_words = F.size(F.split(key, " ")) >= 2
    non_latin = key.rlike(r"[^\x00-\x{024F}\s]")
    return several_words | non_latin


def _year(date: Column) -> Column:
    return F.regexp_extract(date, r"^(\d{4})", 1).try_cast("int")


def _movie_titles(movies: DataFrame, genre_list: DataFrame) -> DataFrame:
    """One row per movie and key, with the genres' names."""
    listed = movies.select("id", F.explode("genres").alias("genre_id"))
    named = join_small(listed, genre_list.select("genre_id", _spaced(F.col("name")).alias("name")), "genre_id")
    genres = named.groupBy("id").agg(F.collect_set("name").alias("movie_genres"))
    codes = F.create_map(*[F.lit(word) for pair in LANGUAGES.items() for word in pair])
    title, original = title_key(F.col("title")), title_key(F.col("original_title"))
    return (
        movies.join(genres, "id", "left")
        .select(
            F.col("id").alias("movie_id"),
            F.col("title").alias("movie_title"),
            _year(F.col("release_date")).alias("movie_year"),
            codes[F.col("language")].alias("movie_language"),
            "movie_genres",
            title.alias("title_key"),
            original.alias("original_key"),
            F.explode(F.array_distinct(F.array(title, original))).alias("key"),
        )
        .where("key <> ''")
        .withColumn("matched_on", F.array_compact(F.array(
            F.when(F.col("original_key") == F.col("key"), "original_title"), F.when(F.col("title_key") == F.col("key"), "title")
        )))
        .drop("title_key", "original_key")
    )


def _show_titles(entries: DataFrame) -> DataFrame:
    """One row per show and key, as last captured."""
    fields = F.struct(
        "snapshot_date",
        _year(F.col("show.premiered")).alias("year"),
        F.col("show.language").alias("language"),
        F.transform("show.genres", _spaced).alias("genres"),
    )
    return (
        entries.where("show.id is not null")
        .groupBy(F.col("show.id").alias("show_id"), title_key(F.col("show.name")).alias("key"))
        .agg(F.min("show.name").alias("show_name"), F.max(fields).alias("show"))
        .where("key <> ''")
    )


def cross_feed_title_matches(movies: DataFrame, entries: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Every pair of a movie id and a show id that share a title key, with the evidence for it.

    `movies` holds id, title, original_title, release_date, language and genres (ids);
    `entries` are schedule entries. What is unknown is null and adds nothing to `evidence`,
    which runs from 0 to 4. Of a pair's several keys, the one with most evidence is given.
    """
    movie_titles, show_titles = _movie_titles(movies, genre_list), _show_titles(entries)
    n_movies = movie_titles.groupBy("key").agg(F.count("*").alias("n_movies"))
    n_shows = show_titles.groupBy("key").agg(F.count("*").alias("n_shows"))
    pairs = movie_titles.join(n_movies.join(n_shows, "key"), "key").join(show_titles, "key").select(
        "*",
        F.abs(F.col("movie_year") - F.col("show.year")).alias("years_apart"),
        jaccard(F.col("movie_genres"), F.col("show.genres")).alias("genre_overlap"),
        (F.col("movie_language") == F.col("show.language")).alias("same_language"),
    )
    title = F.when(_distinctive(F.col("key")), 1.0).otherwise(1 / F.greatest("n_movies", "n_shows"))
    known = (1 / (1 + F.col("years_apart")), F.col("genre_overlap"), F.col("same_language").cast("double"))
    evidence = sum((F.coalesce(part, F.lit(0.0)) for part in known), title)
    found = ("n_movies", "n_shows", "years_apart", "genre_overlap", "same_language")
    best = F.max(F.struct(evidence.alias("evidence"), "key", *found)).alias("best")
    return pairs.groupBy("movie_id", "show_id").agg(
        F.min("movie_title").alias("movie_title"),
        F.min("show_name").alias("show_name"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("matched_on")))).alias("matched_on"),
        best,
    ).select("movie_id", "show_id", "movie_title", "show_name", F.col("best.key").alias("match_key"), "matched_on", *[f"best.{c}" for c in found], "best.evidence")

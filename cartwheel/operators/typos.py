"""Product search that forgives typing errors.

Two words are at most two edits apart only if they become equal once up to two
letters are taken out of each. So words are indexed by all their forms with letters
taken out, equal forms are joined, and the edit distance is worked out for these few
pairs alone. No search is compared with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payloads import with_payload
from cartwheel.schemas import SESSION_PAYLOAD

EDITS = 2


def words_of(text: str) -> Column:
    """Runs of letters and decimal digits of a text in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _shortened(word: Column) -> Column:
    """All forms of a word with one letter taken out; none for an empty word."""
    places = F.when(F.char_length(word) > 0, F.sequence(F.lit(1), F.char_length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.char_length(word))))


def _indexed(words: DataFrame, name: str) -> DataFrame:
    """Each distinct word with its ``form`` at full length and with one or two letters taken out."""
    forms = F.array(F.col(name))
    levels = [forms]
    for _ in range(EDITS):
        forms = F.array_distinct(F.flatten(F.transform(forms, _shortened)))
        levels.append(forms)
    return words.select(name, F.explode(F.array_distinct(F.concat(*levels))).alias("form"))


def typo_search(session_events: DataFrame, products: DataFrame) -> DataFrame:
    """For every distinct search, the products whose names hold each of its words within two edits.

    ``edits`` adds up the fewest edits of each word of the search, repeated ones
    included. Words longer than any name's by more than two letters match nothing and are not indexed,
    however long a search is. Every payload is parsed once per scan.
    """
    searches = with_payload(session_events.where(F.col("event_type") == "search"), SESSION_PAYLOAD, ["search_query"])
    asked = (
        searches.groupBy(F.col("payload.search_query").alias("search_query")).agg(F.count("*").alias("searches"))
        .select("search_query", F.explode(words_of("search_query")).alias("word"))
        .groupBy("search_query", "word")
        .agg(F.count("*").alias("times"))
    )
    named = products.select("product_id", F.explode(words_of("product_name")).alias("name_word")).distinct()
    names = named.select("name_word").distinct()
    longest = names.agg(F.max(F.char_length("name_word"))).scalar()
    asked_words = asked.select("word").distinct().where(F.char_length("word") <= longest + EDITS)
    near = (
        _indexed(asked_words, "word")
        .join(_indexed(names, "name_word"), "form")
        .select("word", "name_word")
        .distinct()
        .withColumn("edits", F.levenshtein("word", "name_word", EDITS))
        .where(F.col("edits") >= 0)
    )
    per_product = near.join(named, "name_word").groupBy("word", "product_id").agg(F.min("edits").alias("edits"))
    needed = asked.groupBy("search_query").agg(F.count("*").alias("needed"))
    matched = (
        asked.join(per_product, "word")
        .groupBy("search_query", "product_id")
        .agg(F.sum(F.col("times") * F.col("edits")).alias("edits"), F.count("*").alias("matched"))
    )
    return (
        matched.join(needed, "search_query")
        .where(F.col("matched") == F.col("needed"))
        .select("search_query", "product_id", F.col("edits").cast("int").alias("edits"))
    )

"""Linking vouchers to the suppliers that their posting texts name.

A name counts where it stands in a text between characters that are neither letters nor
digits, so the words of the name are whole words of the text. Texts and names
therefore meet on the first two words of a name, and only those that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.text import normalized
from kontora.operators.aggregates import money_sum
from kontora.operators.relational import filter_posted
from kontora.plans.invoices import readable_records
from kontora.sources.tables import POSTINGS, read_table

_WORD = r"[\p{L}\p{Nd}]"


def single_spaced(text: Column) -> Column:
    """Lower case, without outer white space, and one space for each inner run of it."""
    return F.regexp_replace(normalized(text), r"\s+", " ")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD}+"), F.lit(0))


def name_key(name: Column) -> Column:
    """The first two words of a name, its only word, or nothing if it has none."""
    return F.array_join(F.slice(_words(name), 1, 2), " ")


def text_keys(text: Column) -> Column:
    """The keys of all names that may stand in ``text``, each once."""

    def keys(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.array_compact(F.concat(F.array(F.lit("")), words, pairs)))

    # The one-element array binds the words, so that the text is split once.
    return F.element_at(F.transform(F.array(_words(text)), keys), 1)


def names_it(text: Column, name: Column) -> Column:
    """Whether the lower-case ``name`` occurs in ``text`` with no letter or digit right before or after it."""
    quoted = F.concat(F.lit(r"\Q"), name, F.lit(r"\E"))  # lower case can't hold the mark that ends the quotation
    return F.regexp_like(text, F.concat(F.lit(f"(?<!{_WORD})"), quoted, F.lit(f"(?!{_WORD})")))


def build_voucher_suppliers(postings: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per voucher and supplier (``leverandor``) named by its postings: how many name it, and their net amount.

    Repeated postings are dropped after the search, so that only what was found is shuffled, never the texts.
    """
    names = suppliers.select(single_spaced(F.col("leverandor")).alias("leverandor")).where("leverandor <> ''").distinct()
    names = names.withColumn("key", name_key(F.col("leverandor")))
    texts = filter_posted(postings).where("tekst is not null").select("posting_id", "bilag_id", "netto_nok", single_spaced(F.col("tekst")).alias("text"))
    met = texts.withColumn("key", F.explode(text_keys(F.col("text")))).join(names, "key")
    found = met.where(names_it(F.col("text"), F.col("leverandor"))).select("posting_id", "bilag_id", "netto_nok", "leverandor").distinct()
    zero = F.lit(0).cast("decimal(28,2)")
    return found.groupBy("bilag_id", "leverandor").agg(F.count(F.lit(1)).alias("lines"), F.coalesce(money_sum("netto_nok"), zero).alias("net_nok"))


def voucher_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers of the delivered extracts that the posting texts of each voucher name."""
    return build_voucher_suppliers(read_table(spark, tables_dir, POSTINGS), readable_records(spark, tables_dir))

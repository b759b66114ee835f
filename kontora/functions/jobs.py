"""Reading polled job-status documents.

A document looks like ``{job_id, status, job_result: {error_message |
rows_loaded | dbt_run_result: {success, exception}, dbt_log: [{level, code,
msg}]}}``. The body is parsed once into a VARIANT; fields are read with
``try_variant_get`` so a missing key, a JSON null or an odd type gives NULL,
and string escapes are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOG_ENTRY_TYPE = "array<struct<level:string,code:string,msg:string>>"


def parsed_body(body: Column) -> Column:
    """VARIANT of a body that is one valid JSON object, else NULL.

    The parser tolerates trailing text after a value, so the body is parsed
    as the first of two array items. The second, its own length, is found
    only where the object ends with the body. JSON lets an object repeat a key; the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def pair(text: Column) -> Column:
        shaped = text.startswith("{") & text.endswith("}")
        both = F.concat(F.lit("["), text, F.lit(","), F.length(text), F.lit("]"))
        return F.struct(F.length(text).cast("string").alias("length"), F.when(shaped, F.try_parse_json(both)).alias("pair"))

    def whole(found: Column) -> Column:
        return F.when(F.try_variant_get(found["pair"], "$[1]", "string") == found["length"], F.try_variant_get(found["pair"], "$[0]", "variant"))

    # One-element arrays bind the trimmed text and the parsed pair, so that each is computed once.
    trimmed = F.array(F.regexp_replace(body, r"^\s+|\s+$", ""))
    return F.element_at(F.transform(F.transform(trimmed, pair), whole), 1)


def status_fields(v: Column) -> dict[str, Column]:
    """Typed fields of a parsed document (all NULL when ``v`` is NULL)."""
    return {
        "status": F.try_variant_get(v, "$.status", "string"),
        "error_message": F.try_variant_get(v, "$.job_result.error_message", "string"),
        "success": F.try_variant_get(v, "$.job_result.dbt_run_result.success", "boolean"),
        "exception": F.try_variant_get(v, "$.job_result.dbt_run_result.exception", "string"),
        "log": F.try_variant_get(v, "$.job_result.dbt_log", LOG_ENTRY_TYPE),
    }


def join_messages(log: Column, keep) -> Column:
    """Messages of the log entries for which ``keep(entry)`` holds, joined by LF
    in log order; entries with a NULL message are skipped; '' when none."""
    kept = F.filter(log, lambda e: keep(e) & e["msg"].isNotNull())
    return F.coalesce(F.array_join(F.transform(kept, lambda e: e["msg"]), "\n"), F.lit(""))


def count_messages(log: Column, keep) -> Column:
    kept = F.filter(log, lambda e: keep(e) & e["msg"].isNotNull())
    return F.coalesce(F.size(kept), F.lit(0))

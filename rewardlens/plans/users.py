"""User export recovery, de-duplication and merging.

A later user export arrives as raw text lines: junk bytes around documents,
blank and NUL-filled lines, truncated or id-less documents.  Each line is
reduced to the text between its first ``{`` and last ``}`` and parsed with
an explicit schema; lines that still fail are quarantined with their text.
Nothing about a bad line can fail the job.

Merging picks, per user id, the newest document with a single combinable
aggregate (``max`` over a precedence struct), so a user with many versions
is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz
from rewardlens.operators.relational import latest_by
from rewardlens.plans import model
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.json_exports import USER_JSON_SCHEMA
from rewardlens.sources.sinks import read_table, save_table, table_exists

SALVAGE_COLUMNS = ["file_name", "line_no", "status", *model.USER_COLUMNS]


def exported_user(doc: Column) -> list[Column]:
    """The typed user columns of a parsed JSON user document."""
    return [
        doc["_id"]["$oid"].alias("user_id"),
        doc["state"].alias("state"),
        epoch_ms_to_ntz(doc["createdDate"]["$date"]).alias("created_datetime"),
        epoch_ms_to_ntz(doc["lastLogin"]["$date"]).alias("last_login_datetime"),
        doc["role"].alias("role"),
        doc["active"].alias("active"),
        doc["signUpSource"].alias("sign_up_source"),
    ]


def salvage_lines(lines: DataFrame) -> DataFrame:
    """Status and recovered user columns for every non-blank export line.

    A line is ok if it holds exactly one JSON object whose ``_id.$oid`` is a
    string.  Blank means empty or only (Unicode) white space; NUL bytes are not white space,
    so a NUL-filled line is kept and rejected.  The ``line`` text is kept
    for the quarantine.
    """
    kept = lines.where(~F.col("line").rlike(r"(?U)^\s*$"))
    candidate = F.regexp_extract(F.col("line"), r"(?s)(\{.*\})", 1)
    # In a list with a number behind it, one strict JSON value is followed by that number and the list's end.
    listed = F.try_parse_json(F.concat(F.lit("["), candidate, F.lit(",0]")))
    whole = ((F.schema_of_variant(F.try_variant_get(listed, "$[1]", "variant")) == "BIGINT")
             & F.try_variant_get(listed, "$[2]", "variant").isNull()
             & (F.schema_of_variant(F.try_variant_get(listed, "$[0]['_id']['$oid']", "variant")) == "STRING"))
    parsed = kept.select("file_name", "line_no", "line", F.coalesce(whole, F.lit(False)).alias("whole"),
                         F.from_json(F.when(candidate != "", candidate), USER_JSON_SCHEMA)
                         .alias("doc"))
    ok = F.col("whole") & F.col("doc._id.$oid").isNotNull()
    return parsed.select(
        "file_name", "line_no",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        *exported_user(F.when(ok, F.col("doc"))),
        "line",
    )


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def salvage_user_export(spark: SparkSession, export_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Recover user documents from the text export; quarantine the rest.

    Saves ``salvaged_users`` (ok lines) and ``user_export_quarantine``
    (rejected lines with their original text) and returns every non-blank
    line's status and recovered columns.
    """
    root = _root(spark, export_dir, out_dir)
    salvaged = salvage_lines(read_export(spark, export_dir, "user_export_lines"))
    save_table(salvaged, root, "_salvage_lines")
    saved = read_table(spark, root, "_salvage_lines")
    save_table(saved.where(F.col("status") == "ok").drop("line"), root, "salvaged_users")
    save_table(saved.where(F.col("status") == "rejected")
               .select("file_name", "line_no", "line"), root, "user_export_quarantine")
    return saved.select(*SALVAGE_COLUMNS)


# Precedence of a user document: export lines (rank 1) beat the user export
# documents (rank 0); among export lines the greater (file, line) wins.
PROVENANCE = ["source_rank", "source_file", "source_line"]


def versions_from_docs(users: DataFrame) -> DataFrame:
    """User model rows as versions of the lowest precedence."""
    return users.select(F.lit(0).alias("source_rank"),
                        F.lit(None).cast("string").alias("source_file"),
                        F.lit(None).cast("long").alias("source_line"), *model.USER_COLUMNS)


def versions_from_lines(salvaged_ok: DataFrame) -> DataFrame:
    """Recovered export lines as versions ranked by (file name, line number)."""
    return salvaged_ok.select(F.lit(1).alias("source_rank"), F.col("file_name").alias("source_file"),
                              F.col("line_no").alias("source_line"), *model.USER_COLUMNS)


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per user id: its highest-precedence version, provenance kept.

    The winning document supplies all columns, so a field it lacks is NULL
    even if an older document had it.  Merging a version set with itself
    changes nothing, so a merge can be rerun safely.
    """
    return latest_by(versions.select(*PROVENANCE, *model.USER_COLUMNS), ["user_id"],
                     PROVENANCE, model.USER_COLUMNS[1:]).select(*PROVENANCE, *model.USER_COLUMNS)


def merge_users(users: DataFrame, saved: DataFrame | None, salvaged_ok: DataFrame) -> DataFrame:
    """Current user model rows merged with all export lines recovered so far.

    ``saved`` is the result of an earlier merge.  Only its rows that came from
    export lines count: the current ``users`` replace those that came from
    user documents.
    """
    versions = versions_from_docs(users).unionByName(versions_from_lines(salvaged_ok))
    if saved is not None:
        versions = versions.unionByName(saved.where("source_rank = 1").select(*PROVENANCE, *model.USER_COLUMNS))
    return merge_versions(versions)


def upsert_users(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the recovered export and the current user documents into the saved user table.

    The saved ``user_current`` table keeps each row's provenance, so a later
    run on a grown export equals a run from scratch that also knows the
    export lines seen before.  Rejected lines are never applied.
    """
    root = _root(spark, export_dir, out_dir)
    saved = read_table(spark, root, "user_current") if table_exists(spark, root, "user_current") else None
    lines = salvage_lines(read_export(spark, export_dir, "user_export_lines")).where("status = 'ok'")
    users = model.user_table(read_export(spark, export_dir, "user_docs"))
    save_table(merge_users(users, saved, lines), root, "user_current")
    return read_table(spark, root, "user_current").select(*model.USER_COLUMNS)


def dedupe_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """The user table with one row per user id (copies are identical)."""
    users = read_export(spark, export_dir, "user_docs").dropDuplicates(["_id"])
    return model.user_table(users)

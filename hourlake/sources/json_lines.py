"""Tolerant parsing of archive lines into nested event records.

Each line is parsed once with ``from_json`` into the six top-level fields
that are read, as VARIANT values, so that each keeps its exact JSON kind.
Fields that are not read, such as the
large ``payload``, are skipped by the parser and never materialised.

Every line gets one of four outcomes:

* ``skipped``  - empty or only white space;
* ``rejected`` - not one complete JSON object (truncated text, junk, a
  top-level array or scalar); such lines are quarantined unchanged;
* ``flagged``  - an object in which a read field has the wrong JSON kind; that
  field reads as NULL and the rest of the row is kept;
* ``ok``       - every other object.

A missing or null field is never wrong. The expected kinds are: ``id``,
``type``, ``actor.login``, ``actor.display_login``, ``repo.name`` and
``repo.url`` strings; ``created_at`` an ISO-8601 time text; ``public`` a
boolean; ``actor`` and ``repo`` objects; ``actor.id`` and ``repo.id``
integers.

Everything here is a narrow, shuffle-free projection that runs inside
whole-stage code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.paths import source_hour_of_path

# The line is parsed as the first element of an array whose second one is a mark. Only a line
# that is one complete value leaves the array with exactly these two elements. The mark's name is drawn anew in each
# process, so no line can hold it.
_FIELDS = ("id", "type", "created_at", "public", "actor", "repo")
_MARK = f"~{uuid.uuid4().hex}"
_END = f',{{"{_MARK}":true}}]'
# Strict JSON: no single quotes and no NaN or Infinity literals.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# White space as in Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"

OK, FLAGGED, REJECTED, SKIPPED = "ok", "flagged", "rejected", "skipped"

# JSON kinds a value can have, named as in the reports.
JSON_KINDS = ("array", "boolean", "integer", "null", "number", "object", "string")


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value; SQL NULL (a missing member) gives NULL.

    ``integer`` is a number without fraction or exponent, ``number`` any other. Integers up to
    18 digits are stored as such, so a shorter decimal without scale was written with a fraction, as 12.0.
    """
    return kind_of_type(F.schema_of_variant(v))


def kind_of_type(s: Column) -> Column:
    """JSON kind of a value by its ``schema_of_variant`` text.

    The text is read several times, so for many rows it should be a column of an earlier projection: then it is worked out once.
    """
    return (
        F.when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "VOID", "null")
        .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | _is_large(s), "integer")
        .when(s.isNotNull(), "number")
    )


def _is_large(s: Column) -> Column:
    """Whether a type text is that of whole numbers of 19 digits and more."""
    return s.startswith("DECIMAL") & s.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _id_source(owner: str) -> Column:
    """The id as the line writes it."""
    return F.get_json_object("line", f"$.{owner}.id")


def _is_integer(s: Column, owner: str) -> Column:
    """Whether an id is a whole number. From 19 digits on, what is stored no longer tells whether a fraction was written, so the line itself decides."""
    large = (s == "DOUBLE") | _is_large(s)
    return F.when(s.endswith("INT"), True).when(large, _id_source(owner).rlike(r"^-?\d+$")).otherwise(False)


def accept_repeated_names(spark: SparkSession) -> None:
    """Let objects repeat a member name, as JSON allows; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrong(s: Column, expected: Column) -> Column:
    """Whether a value, by its type text, is neither null nor as expected; NULL if it is missing."""
    return (s != "VOID") & ~expected


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the session's cores when the input has fewer partitions than that.

    Parsing is CPU-bound; a single large file read by one task would leave
    the other cores idle. Large inputs already have many more partitions
    than cores and are left as they are (no shuffle).
    """
    if lines.isStreaming or "line_no" not in lines.columns:
        return lines
    try:
        n = lines.sparkSession.sparkContext.defaultParallelism
        parts = lines.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return lines
    if parts >= n:
        return lines
    # Contiguous ranges of (file, line): every core gets work, and each task
    # holds whole runs of few hours, so hour-partitioned writes stay at about
    # one file per hour. The sampled bounds are the same on a task retry.
    return lines.repartitionByRange(n, "file_path", "line_no")


def _values(lines: DataFrame, fields: tuple[str, ...] = _FIELDS) -> DataFrame:
    """The lines with the VARIANT value of each field, whether they are events, and the status of those that are not."""
    accept_repeated_names(lines.sparkSession)
    whole = F.concat(F.lit("["), F.col("line"), F.lit(_END))
    schema = f"array<struct<{', '.join(f'{c} variant' for c in fields)}, `{_MARK}` boolean>>"
    parsed = lines.select("*", F.explode(F.array(F.from_json(whole, schema, _PARSE_OPTIONS))).alias("_values"))
    event = F.get("_values", F.lit(0))
    complete = (F.size("_values") == 2) & event.isNotNull() & F.get("_values", F.lit(1))[_MARK]
    parsed = parsed.select(*lines.columns, F.coalesce(complete, F.lit(False)).alias("_complete"), event.alias("_event"))
    # A blank line is no complete value, so only lines that are none are trimmed.
    blank = F.btrim(F.col("line"), F.lit(_WHITE_SPACE)) == ""
    judged = parsed.select(
        *lines.columns,
        F.col("_complete").alias("_is_event"),
        F.when(~F.col("_complete"), F.when(blank, SKIPPED).otherwise(REJECTED)).alias("_pre_status"),
        # What was read of any other line doesn't count.
        F.when(F.col("_complete"), F.col("_event")).alias("_event"),
    )
    return judged.select(*lines.columns, "_pre_status", "_is_event", *(F.col("_event")[c].alias(f"_{c}") for c in fields))


def parse_lines(lines: DataFrame, payload: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Classify and parse archive lines.

    Input columns: ``file_path``, ``line_no``, ``line`` (others are carried).
    Adds ``source_hour``, ``status``, ``bad_fields`` (sorted dotted paths) and
    the typed fields ``id``, ``type``, ``created_at`` (timestamp), ``public``,
    ``actor`` and ``repo`` (structs) plus ``actor_id_text`` and
    ``repo_id_text``, the integer ids as exact decimal text. Typed fields are
    NULL unless the line is an object and the field has its expected kind.
    With ``payload``, the event's payload follows as a VARIANT, whatever its kind.
    ``columns`` names the only columns that are wanted; the others are then not worked out.
    """
    fields = (*_FIELDS, "payload") if payload else _FIELDS
    members = {
        "_actor_id": ("_actor", "id"),
        "_actor_login": ("_actor", "login"),
        "_actor_display": ("_actor", "display_login"),
        "_repo_id": ("_repo", "id"),
        "_repo_name": ("_repo", "name"),
        "_repo_url": ("_repo", "url"),
    }
    # A value that is no object has no members. Each value's type is worked out once, in a projection of its own.
    values = _values(lines, fields).select("*", *(member(F.col(owner), name).alias(c) for c, (owner, name) in members.items()))
    single = [*(f"_{c}" for c in _FIELDS if c not in ("actor", "repo")), *members]

    def owner_type(owner: str, known: str) -> Column:
        # The type of an object lists its members, which takes long; a value that has a member is an object anyway.
        return F.when(F.col(known).isNotNull(), "OBJECT").otherwise(F.schema_of_variant(owner))

    typed = values.select(
        "*",
        *(F.schema_of_variant(c).alias(f"_s{c}") for c in single),
        owner_type("_actor", "_actor_id").alias("_s_actor"),
        owner_type("_repo", "_repo_id").alias("_s_repo"),
    )
    owners = {"_actor_id": "actor", "_repo_id": "repo"}
    kinds = typed.select(
        "*",
        *(_is_integer(F.col(f"_s{c}"), owner).alias(f"_whole{c}") for c, owner in owners.items()),
        F.when(F.col("_s_created_at") == "STRING", F.variant_get("_created_at", "$", "string")).alias("_created_text"),
    )
    nested = kinds.select(
        "*",
        # A time alone would be taken for today's, so a full date is required.
        F.when(F.col("_created_text").rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.expr("try_cast(_created_text AS timestamp)")).alias("_created_ts"),
    )

    def text(v: str) -> Column:
        return F.when(F.col(f"_s{v}") == "STRING", F.variant_get(v, "$", "string"))

    def integer_text(v: str) -> Column:
        exact = F.when(F.col(f"_s{v}") == "DOUBLE", _id_source(owners[v])).otherwise(F.variant_get(v, "$", "string"))
        return F.when(F.col(f"_whole{v}"), exact)

    def integer(v: str) -> Column:
        return F.when(F.col(f"_whole{v}"), F.try_variant_get(v, "$", "bigint"))

    def not_text(v: str) -> Column:
        return ~F.col(f"_s{v}").isin("STRING", "VOID")

    actor_ok, repo_ok = F.col("_s_actor").startswith("OBJECT"), F.col("_s_repo").startswith("OBJECT")
    checks = [
        ("actor", _wrong(F.col("_s_actor"), actor_ok)),
        ("actor.display_login", not_text("_actor_display")),
        ("actor.id", _wrong(F.col("_s_actor_id"), F.col("_whole_actor_id"))),
        ("actor.login", not_text("_actor_login")),
        ("created_at", not_text("_created_at") | (F.col("_created_text").isNotNull() & F.col("_created_ts").isNull())),
        ("id", not_text("_id")),
        ("public", ~F.col("_s_public").isin("BOOLEAN", "VOID")),
        ("repo", _wrong(F.col("_s_repo"), repo_ok)),
        ("repo.id", _wrong(F.col("_s_repo_id"), F.col("_whole_repo_id"))),
        ("repo.name", not_text("_repo_name")),
        ("repo.url", not_text("_repo_url")),
        ("type", not_text("_type")),
    ]
    # Joined as text once: an array would be filtered by a function outside code generation.
    checked = nested.select("*", F.concat_ws(" ", *(F.when(c, name) for name, c in checks)).alias("_bad"))
    flagged = F.col("_bad") != ""
    out = {c: F.col(c) for c in lines.columns} | {
        "source_hour": source_hour_of_path(F.col("file_path")),
        "is_event": F.col("_is_event"),
        "status": F.coalesce(F.col("_pre_status"), F.when(flagged, FLAGGED).otherwise(OK)),
        "bad_fields": F.when(flagged, F.split("_bad", " ")).otherwise(F.array().cast("array<string>")),
        "id": text("_id"),
        "type": text("_type"),
        "created_at": F.col("_created_ts"),
        "public": F.when(F.col("_s_public") == "BOOLEAN", F.variant_get("_public", "$", "boolean")),
        "actor": F.when(
            actor_ok,
            F.struct(integer("_actor_id").alias("id"), text("_actor_login").alias("login"), text("_actor_display").alias("display_login")),
        ),
        "repo": F.when(
            repo_ok, F.struct(integer("_repo_id").alias("id"), text("_repo_name").alias("name"), text("_repo_url").alias("url"))
        ),
        "actor_id_text": integer_text("_actor_id"),
        "repo_id_text": integer_text("_repo_id"),
    }
    if payload:
        out["payload"] = F.col("_payload")
    return _barrier(checked.select(*(v.alias(c) for c, v in out.items() if columns is None or c in columns)))


def _barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters stay above the parse.

    Filters cannot be pushed below a generator. Without this, a filter on a
    parsed field (a length check, a status test) would be pushed down and
    would inline the kind checks, and even the parse itself, into a filter
    outside code generation, evaluating them more than once per line.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def is_event(status: Column) -> Column:
    """Lines that are one JSON object, and so give an event row, by their status."""
    return status.isin(OK, FLAGGED)


def events_only(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output that are JSON objects (the ``is_event`` column, computed once)."""
    return parsed.where(F.col("is_event"))


def scan_events(lines: DataFrame) -> DataFrame:
    """Nested event records with a declared schema (one per object line).

    Keeps each record's file, line number and archive hour; undeclared fields
    such as ``payload`` and ``org`` are not read.
    """
    return events_only(parse_lines(lines)).select(
        "file_path", "line_no", "id", "type", "created_at", "public", "actor", "repo", "source_hour"
    )


def classify(lines: DataFrame) -> DataFrame:
    """Parse outcome of every line: ``file_path, line_no, status, bad_fields``."""
    return parse_lines(lines).select("file_path", "line_no", "status", "bad_fields")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, unchanged, with their hour; the fields of the others are not looked at."""
    outcome = _barrier(_values(lines).select("file_path", "line_no", "line", "_pre_status"))
    return outcome.where(F.col("_pre_status") == REJECTED).select("file_path", "line_no", source_hour_of_path(F.col("file_path")).alias("source_hour"), "line")

"""Formatting tool calls of chats for training.

Calls and results are linked by a hash join on their identifier.  A call may
say which call's result it needs; calls are put in an order in which results
come before the calls that need them.  Arguments are validated against the
tools' schemas, and the messages are written as canonical JSON: without white
space, and with the members of arguments in the order of their names.

There is one row for each call, never one for a whole chat, so a chat of any
length is spread over tasks.  Ordering a table by ``conv_id, step, call_id``
gives the chats' calls in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.session import checkpoint_dir

KEY = ["conv_id", "call_id"]

# For each tool: its arguments with their JSON type, and whether they are required.
Schemas = dict[str, dict[str, tuple[str, bool]]]

# What the types of JSON Schema are called when Spark describes a value.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}


def _argument_errors(schemas: Schemas) -> Column:
    """What is wrong with the parsed ``value`` of the arguments of tool ``name``."""
    names = F.map_keys(F.try_variant_get(F.col("value"), "$", "map<string,variant>"))
    checks = F.lit(None).cast("array<string>")
    for tool, arguments in schemas.items():
        found = []
        for name, (kind, required) in arguments.items():
            # The type of a missing argument is NULL, that of a JSON null is VOID.
            given = F.schema_of_variant(F.try_variant_get(F.col("value"), f"$['{name}']", "variant"))
            found.append(F.when(given.isNull(), F.lit(f"missing: {name}") if required else F.lit(None))
                         .when(~given.rlike(f"^({TYPES[kind]})$"), F.lit(f"not {kind}: {name}")))
        known = F.array(*[F.lit(n) for n in arguments]).cast("array<string>")
        unknown = F.transform(F.array_except(names, known), lambda n: F.concat(F.lit("unknown: "), n))
        checks = F.when(F.col("name") == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown)).otherwise(checks)
    return (F.when(names.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.coalesce(checks, F.array(F.lit("unknown tool")))))


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): how many calls must come before each one; NULL for calls that wait for each other.

    ``after`` names the call of the same chat whose result is needed.  A NULL
    or unknown one needs nothing.  Each round doubles the distance that a call
    looks back, so a chain of n calls takes log2(n) rounds.
    """
    checkpoint_dir(calls.sparkSession)
    calls = calls.select(*KEY, "after")
    asked = calls.select("conv_id", F.col("after").alias("call_id")).where("call_id IS NOT NULL").distinct()
    known = asked.join(calls, KEY).select(F.col("conv_id").alias("chat"), F.col("call_id").alias("up")).checkpoint()
    steps = (calls.join(known, F.expr("conv_id = chat AND after = up"), "left")
             .select(*KEY, "up", F.col("up").isNotNull().cast("long").alias("step"))).checkpoint()
    for _ in range(steps.count().bit_length()):
        if steps.where("up IS NOT NULL").isEmpty():
            break
        back = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        steps = steps.join(back, ["conv_id", "up"], "left").select(
            *KEY, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")).checkpoint()
    # Whoever still looks back after that many rounds goes in a circle.
    return steps.select(*KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Link, order, validate and write the tool calls of chats.

    ``calls`` has conv_id, call_id, name, arguments (JSON text) and after;
    ``results`` has conv_id, call_id and content.  Other columns are ignored.
    Returns a row for each identifier: conv_id, call_id, step, errors (empty
    for a valid pair), copies (rows that repeat the call), call and result
    (messages as JSON text, NULL where there is none).

    Of rows that repeat an identifier, the least by name, arguments and after
    is written; an error says so if they differ.  A result without a call, a
    call without a result, and calls that wait for each other have errors.
    Rows with a NULL conv_id or call_id link to nothing, and are left out.
    """
    named = [F.col(c).cast("string").alias(c) for c in ("name", "arguments", "after")]
    one = (calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").select(*KEY, F.struct(*named).alias("asked"))
           .groupBy(*KEY).agg(F.min("asked").alias("least"), F.max("asked").alias("most"), F.count(F.lit(1)).alias("copies")))
    one = one.select(*KEY, "least.*", "copies", (F.col("least") != F.col("most")).alias("calls_differ"))
    checkpoint_dir(calls.sparkSession)
    one = one.checkpoint()
    content = F.coalesce(F.col("content").cast("string"), F.lit(""))
    answers = (results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEY)
               .agg(F.min(content).alias("content"), (F.min(content) != F.max(content)).alias("results_differ")))
    linked = (one.join(call_steps(one), KEY).join(answers.hint("shuffle_hash"), KEY, "full")
              .withColumn("value", F.try_parse_json("arguments")))
    has_call, has_result = F.col("copies").isNotNull(), F.col("content").isNotNull()
    errors = F.concat(
        F.when(has_call, _argument_errors(schemas)).otherwise(F.array(F.lit("no call"))),
        F.array_compact(F.array(
            F.when(~has_result, "no result"), F.when(has_call & F.col("step").isNull(), "waits for itself"),
            F.when(F.col("calls_differ"), "calls differ"), F.when(F.col("results_differ"), "results differ"))))
    arguments = F.coalesce(F.to_json("value"), F.to_json(F.struct(F.col("arguments").alias("text"))))
    call = F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.expr(
        "substring(to_json(named_struct('id', call_id, 'name', name, 'role', 'assistant')), 2)"))
    result = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    return linked.select(*KEY, "step", errors.alias("errors"), "copies", F.when(has_call, call).alias("call"),
                         F.when(has_result, result).alias("result"))

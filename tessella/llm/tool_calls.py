"""Chat messages with tool calls, linked, ordered, validated and written as JSON.

Calls and results are joined by their identifier. A call that uses the results
of others comes after them, whatever order the log has. Arguments are checked
against the schema of their tool, and every message becomes one line of JSON
with sorted keys.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.columns import settle

#: What ``schema_of_variant`` calls the types of JSON schemas.
VARIANT_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*|FLOAT", "boolean": "BOOLEAN",
    "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID",
}
#: Calls are ordered in groups of so many turns; a group with more calls than this is split by their identifiers.
GROUP_TURNS, GROUP_CALLS = 512, 1024


def argument_errors(tool: Column, arguments: Column, schemas: dict[str, dict[str, Any]]) -> Column:
    """What is wrong with the parsed ``arguments`` of a call, as an array of texts.

    A schema gives the ``properties`` with their ``type`` and, where only some
    texts are allowed, ``enum``, and the names that are ``required``. Other
    keywords raise an error, as they would go unchecked.
    """
    for name, schema in schemas.items():
        parts = {name: (schema, {"type", "properties", "required"})} \
            | {f"{name}.{field}": (rules, {"type", "enum"}) for field, rules in schema.get("properties", {}).items()}
        for place, (part, known) in parts.items():
            if unknown := set(part) - known:
                raise ValueError(f"the schema of {place} has unsupported keywords: {', '.join(sorted(unknown))}")
    errors = F.when(arguments.isNull(), F.array(F.lit("arguments are no JSON")))
    errors = errors.when(~F.schema_of_variant(arguments).startswith("OBJECT<"), F.array(F.lit("arguments are no object")))
    for name, schema in schemas.items():
        found = []
        for field, rules in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$['{field}']", "variant")
            kind = f"(?s)^({VARIANT_TYPES[rules['type']]})$"
            if field in schema.get("required", ()):
                found.append(F.when(value.isNull(), F.lit(f"{field} is missing")))
            found.append(F.when(~F.rlike(F.schema_of_variant(value), F.lit(kind)), F.lit(f"{field} is no {rules['type']}")))
            if "enum" in rules:
                text = F.try_variant_get(arguments, f"$['{field}']", "string")
                found.append(F.when(~text.isin(rules["enum"]), F.lit(f"{field} has an unknown value")))
        errors = errors.when(tool == name, F.array_compact(F.array(*found)) if found else F.array().cast("array<string>"))
    return errors.otherwise(F.array(F.lit("unknown tool")))


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, at, step``: the place of each call after all that it needs.

    ``at`` is the latest turn of the call and its needs, and ``step`` the
    length of the longest chain of needs below it. A round goes once through
    each group of neighbouring calls and places those whose needs are placed, so
    that a chain takes a round for each group that it crosses and not for each
    call. Rounds go forward and backward in turn, as logs can have a call before
    what it needs. Calls that need each other in a circle, or need a call that
    is not there, are left out.
    """
    key = ["conv_id", "call_id"]
    needy = F.coalesce(F.size("needs"), F.lit(0)) > 0
    newest = settle(calls.filter(~needy).select(*key, F.col("turn").alias("at"), F.lit(0).alias("step")))
    placed = newest
    stretch = F.floor(F.coalesce("turn", F.lit(0)) / GROUP_TURNS)
    waiting = calls.filter(needy).select(*key, "turn", F.array_distinct("needs").alias("needs"), stretch.alias("stretch"))
    groups = waiting.groupBy("conv_id", "stretch").agg(F.ceil(F.count(F.lit(1)) / GROUP_CALLS).alias("parts"))
    waiting = settle(waiting.join(groups, ["conv_id", "stretch"])
                     .withColumn("part", F.pmod(F.xxhash64("call_id"), F.col("parts"))).drop("parts")
                     .withColumns({"at": F.col("turn"), "step": F.lit(0)}))
    forward, idle = True, 0
    while idle < 2 and not waiting.isEmpty():
        waiting = settle(with_placed_needs(waiting, newest))
        newest = settle(place_groups(waiting, forward))
        idle = idle + 1 if newest.isEmpty() else 0
        placed = placed.union(newest)
        waiting = waiting.join(newest, key, "left_anti")
        forward = not forward
    return placed


def with_placed_needs(waiting: DataFrame, placed: DataFrame) -> DataFrame:
    """Take the calls in ``placed`` off the ``needs`` of ``waiting`` calls, which come after them."""
    found = waiting.select("conv_id", "call_id", F.explode("needs").alias("needed")) \
        .join(placed.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]) \
        .groupBy("conv_id", "call_id").agg(F.collect_set("needed").alias("met"), F.max("at").alias("after"), F.max("step").alias("below"))
    return waiting.join(found, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "turn", "stretch", "part",
        F.when(F.col("met").isNull(), F.col("needs")).otherwise(F.array_except("needs", "met")).alias("needs"),
        F.greatest("at", "after").alias("at"), F.greatest("step", F.col("below") + 1).alias("step"))


def place_groups(waiting: DataFrame, forward: bool) -> DataFrame:
    """``conv_id, call_id, at, step`` of the calls that one pass through each group can place."""
    return waiting.groupBy("conv_id", "stretch", "part") \
        .agg(F.sort_array(F.collect_list(F.struct("turn", "call_id", "needs", "at", "step")), asc=forward).alias("calls")) \
        .withColumn("done", F.expr("""aggregate(calls, cast(map() as map<string, struct<at: bigint, step: int>>), (done, c) ->
            if(forall(c.needs, n -> map_contains_key(done, n)) and not map_contains_key(done, c.call_id),
               map_concat(done, map(c.call_id, named_struct(
                   'at', cast(greatest(c.at, array_max(transform(c.needs, n -> done[n].at))) as bigint),
                   'step', greatest(c.step, array_max(transform(c.needs, n -> done[n].step)) + 1)))),
               done))""")) \
        .select("conv_id", F.explode("done").alias("call_id", "place")).select("conv_id", "call_id", "place.*")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """Link the tool calls in chat ``messages`` with their results.

    ``messages`` has ``conv_id, turn, role, text`` and, for a call (role
    ``assistant``) or a result (role ``tool``), its ``call_id``; a call also
    has ``tool``, ``arguments`` as JSON text and ``needs``, the identifiers of
    the calls whose results it uses.

    Returns one row per message: ``conv_id, at, step, part, call_id, role,
    status, errors, message``. In the order of ``at, step, call_id, part`` a
    conversation has each call after what it needs and right before its result.
    The status of a call is ``answered``, ``unanswered``, ``invalid`` (see
    ``errors``), ``repeated`` (the identifier belongs to an earlier call) or
    ``unordered`` (it needs itself or a missing call); that of a result is
    ``linked`` or ``orphan``, and other messages have ``plain``. Null texts and
    arguments are left out of the JSON; a message without a conversation or
    identifier links to nothing.
    """
    key = ["conv_id", "call_id"]
    is_call = (F.col("role") == "assistant") & F.col("call_id").isNotNull()
    is_result = (F.col("role") == "tool") & F.col("call_id").isNotNull()
    parsed = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs",
                             F.when(is_call, 0).when(is_result, 1).otherwise(-1).alias("kind"))
    owners = settle(parsed.filter("kind = 0").groupBy(*key).agg(
        F.min_by(F.struct("turn", "needs"), F.struct("turn", "tool", "arguments")).alias("first"))
        .select(*key, "first.*"))
    answered = parsed.filter("kind = 1").select(*key).distinct().withColumn("has_result", F.lit(True))
    known = owners.select(*key, F.col("turn").alias("called")).join(order_calls(owners), key, "left") \
        .join(answered.hint("shuffle_hash"), key, "left")
    linked = parsed.join(known.hint("shuffle_hash"), key, "left") \
        .withColumn("parsed", F.try_parse_json("arguments")) \
        .withColumn("errors", F.when(F.col("kind") == 0, argument_errors(F.col("tool"), F.col("parsed"), schemas)))
    status = F.when(F.col("kind") == -1, "plain") \
        .when(F.col("kind") == 1, F.when(F.col("called").isNull(), "orphan").otherwise("linked")) \
        .when(F.col("turn") > F.col("called"), "repeated") \
        .when(F.size("errors") > 0, "invalid").when(F.col("at").isNull(), "unordered") \
        .when(F.col("has_result"), "answered").otherwise("unanswered")
    call = F.when(F.col("kind") == 0, F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"),
                                               F.col("tool").alias("name")))
    message = F.to_json(F.struct(F.col("text").alias("content"), "role", call.alias("tool_call"),
                                 F.when(F.col("kind") == 1, F.col("call_id")).alias("tool_call_id")))
    own_place = F.col("at").isNull() | (F.col("kind") == 0) & (F.col("turn") > F.col("called"))
    return linked.select("conv_id", F.when(own_place, F.col("turn")).otherwise(F.col("at")).alias("at"),
                         F.when(own_place, 0).otherwise(F.col("step")).alias("step"),
                         F.greatest("kind", F.lit(0)).alias("part"), "call_id", "role", status.alias("status"), "errors",
                         message.alias("message"))

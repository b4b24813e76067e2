"""Link tool calls with their results, order them, check their arguments and write canonical JSON.

Calls and results are hash-joined by conversation and call identifier. A call may name an earlier
one whose result it uses; its level is the number of calls before it on that chain, found by
doubling the distance covered in each pass. Sorting by (conv_id, level, turn, call_id) puts every
call after those it depends on. Everything runs as DataFrame expressions, one row per call, so a
conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.common import materialise

KEY = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): level is null for calls on a cycle or behind one."""
    known = calls.select(*KEY)
    parents = calls.select("conv_id", F.col("call_id").alias("own"), F.col("parent_id").alias("call_id")).join(known, KEY, "left_semi")
    parents = parents.select("conv_id", F.col("own").alias("call_id"), F.col("call_id").alias("above"))
    steps = materialise(known.join(parents, KEY, "left").withColumn("level", F.when(F.col("above").isNull(), 0).otherwise(1).cast("long")), "call-levels")
    waiting, covered = steps.filter("above is not null").count(), 1
    while waiting and covered <= waiting:  # a chain has no more calls than wait for another
        jump = steps.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"), F.col("level").alias("more"))
        steps = materialise(steps.join(jump, ["conv_id", "above"], "left")
                            .select(*KEY, F.col("next").alias("above"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call-levels")
        covered *= 2
        if steps.filter("above is not null").isEmpty():
            break
    return steps.select(*KEY, F.when(F.col("above").isNull(), F.col("level")).alias("level"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with both identifiers, with `repeat`: how many earlier rows have the same ones."""
    usable = rows.filter(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    return usable.select(*KEY, *order, (F.row_number().over(Window.partitionBy(*KEY).orderBy(*order)) - 1).alias("repeat"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call of its own: conv_id, call_id, turn, level, status, errors and record.

    calls: conv_id, call_id, turn, tool, arguments (JSON text), parent_id. results: conv_id, call_id,
    turn, content. schemas: tool, field, type (string, number, boolean, array or object), required.
    status is 'ok', 'invalid' (see errors), 'no_result', 'cycle', 'no_call' or 'repeated_id', the last of
    these that holds. Of calls or results that repeat an identifier the earliest is linked; each later one
    is a row of its own with status 'repeated_id' and no level. Rows without conv_id or
    call_id can't be linked and are left out. `record` is JSON with sorted keys and no white space.
    Null arguments count as an empty object; unknown tools and fields are errors. Empty tables give no rows.
    """
    own = materialise(_numbered(calls, "turn", "tool", "arguments", "parent_id"), "tool-calls")
    answers = _numbered(results, "turn", "content").select(F.col("conv_id").alias("of_conv"), F.col("call_id").alias("of_call"), F.col("turn").alias("answered"), "content", F.col("repeat").alias("again"))
    fields = schemas.groupBy("tool").agg(F.collect_set(F.struct("field", "type", "required")).alias("fields"))  # a tool's own fields: few
    parsed = (own.join(call_levels(own.filter("repeat = 0")), KEY).join(fields, "tool", "left")
              .withColumn("json", F.expr("try_parse_json(coalesce(arguments, '{}'))"))
              .withColumn("values", F.expr("try_variant_get(json, '$', 'map<string,variant>')")))
    found = ("case when {0} = 'STRING' then 'string' when {0} = 'BOOLEAN' then 'boolean' when {0} rlike '^(BIGINT|DECIMAL|DOUBLE|FLOAT)' then 'number' "
             "when {0} like 'ARRAY%' then 'array' when {0} like 'OBJECT%' then 'object' else 'null' end").format("schema_of_variant(values[f.field])")
    problems = F.expr(f"""array_sort(concat(
        transform(filter(fields, f -> f.required and not coalesce(map_contains_key(values, f.field), false)), f -> concat('missing ', f.field)),
        transform(filter(fields, f -> coalesce(map_contains_key(values, f.field), false) and {found} <> f.type), f -> concat('wrong type of ', f.field)),
        transform(filter(map_keys(values), k -> not exists(fields, f -> f.field = k)), k -> concat('unknown ', k))))""")
    errors = (F.when(F.col("fields").isNull(), F.array(F.lit("unknown tool"))).when(F.col("values").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(problems))
    # A sum, so that the join needs no more than the rows' order by identifier.
    first = (F.col("conv_id") == F.col("of_conv")) & (F.col("call_id") == F.col("of_call")) & (F.col("repeat") + F.col("again") == 0)
    linked = parsed.withColumn("errors", errors).join(answers, first, "full_outer")
    linked = linked.withColumns({"conv_id": F.coalesce("conv_id", "of_conv"), "call_id": F.coalesce("call_id", "of_call"), "repeated": F.coalesce("repeat", "again") > 0})
    status = (F.when(F.col("repeated"), "repeated_id").when(F.col("turn").isNull() & F.col("errors").isNull(), "no_call").when(F.col("level").isNull(), "cycle").when(F.col("answered").isNull(), "no_result")
              .when(F.size("errors") > 0, "invalid").otherwise("ok"))
    record = F.expr("to_json(parse_json(to_json(named_struct('arguments', json, 'id', call_id, 'result', content, 'tool', tool))))")
    return linked.select(*KEY, F.coalesce("turn", "answered").alias("turn"), F.when(~F.col("repeated"), F.col("level")).alias("level"), status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), record.alias("record"))

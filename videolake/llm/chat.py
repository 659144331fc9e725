"""Format tool-use conversations: join calls to their results, then order, validate and serialise them.

Input columns (other columns are ignored and duplicate rows are deduplicated):
- messages: `conv_id`, `turn`, `role`, `text`;
- calls: `conv_id`, `turn`, `call_id`, `name`, `arguments` (JSON text), `depends_on` (ids of prerequisite calls);
- results: `conv_id`, `call_id`, `content`.

Joins on `conv_id` and `turn` are null-safe, but a null call id never matches.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from videolake.llm.call_order import TURN_KEYS, compute_call_levels
from videolake.llm.tasks import map_rows
from videolake.llm.tool_arguments import (
    canonical,
    parse_json,
    read_schema,
    iter_violations,
)
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import with_position
from videolake.storage.scratch import materialize

MESSAGES_PER_PART = 1000

_CALL_KEYS = ["conv_id", "call_id"]


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call, joined to its result, and one per orphan result. `schemas` holds each tool's schema.

    The columns are `conv_id`, `turn`, `call_id`, `name`, `arguments` (canonical JSON, or a JSON string if malformed),
    `level` (topological level within the turn), `called`, `answered`, `content` and an array of `problems`:
    - `missing_result`, `orphan_result`, `conflicting_results` (the minimum content is kept), `ambiguous_id`;
    - `unknown_dependency`, `later_dependency` (neither affects the order), `cyclic_dependency` (null level);
    - `unknown_tool`, `malformed_arguments` (including null), and `invalid_arguments` with a path and a keyword.
    """
    validated_calls = materialize(
        _validate_arguments(
            calls, {name: read_schema(schema) for name, schema in schemas.items()}
        )
    )
    calls_by_id = validated_calls.filter(col("call_id").isNotNull()).groupBy(_CALL_KEYS)
    id_stats = materialize(
        calls_by_id.agg(F.min("turn").alias("first_turn"), count("*").alias("uses"))
    )
    deduped_results = materialize(_deduplicate_results(results))

    with_levels = lookup_join(
        validated_calls.drop("depends_on"),
        _resolve_dependencies(validated_calls, id_stats),
        [*TURN_KEYS, "call_id"],
    )
    with_id_counts = lookup_join(
        with_levels, id_stats.filter(col("uses") > 1).drop("first_turn"), _CALL_KEYS
    )
    problems = _build_problems_array(
        missing_result=col("disputed").isNull(),
        conflicting_results=col("disputed"),
        ambiguous_id=col("uses") > 1,
        unknown_dependency=col("unknown"),
        later_dependency=col("later"),
        cyclic_dependency=col("waits") & col("level").isNull(),
    )
    linked_calls = _hash_join(with_id_counts, deduped_results).select(
        *TURN_KEYS,
        "call_id",
        "name",
        "arguments",
        when(col("waits"), col("level")).otherwise(0).alias("level"),
        lit(True).alias("called"),
        col("disputed").isNotNull().alias("answered"),
        "content",
        concat(problems, "problems").alias("problems"),
    )
    orphan_results = lookup_join(
        deduped_results, id_stats.select(_CALL_KEYS), _CALL_KEYS, "left_anti"
    ).select(
        *_CALL_KEYS,
        "content",
        lit(False).alias("called"),
        lit(True).alias("answered"),
        _build_problems_array(
            orphan_result=lit(True), conflicting_results=col("disputed")
        ).alias("problems"),
    )
    return linked_calls.unionByName(orphan_results, allowMissingColumns=True)


def format_conversations(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Serialise each conversation as canonical JSON, `{"messages":[...]}`, in parts of at most `messages_per_part`.

    Messages are sorted by turn, nulls last. Within a turn, each level's calls precede their results, both sorted by
    id, and text messages come last; the JSON breaks any remaining ties. Rows with problems are kept, nothing is
    truncated, and nulls are preserved. Returns `conv_id`, `part`, `n_messages`, `n_calls`, `problems` (the distinct
    problem types from `link_tool_calls`) and `json`.
    """
    # Each input row yields about one message, so skew can be estimated from the input ids without materializing text.
    conv_ids = reduce(
        DataFrame.union, (df.select("conv_id") for df in (messages, calls, results))
    )
    conv_skew = estimate_group_skew(conv_ids, "conv_id")
    message_rows = _build_message_rows(
        messages, link_tool_calls(calls, results, schemas)
    )
    numbered_messages = with_position(
        conv_skew.cluster(message_rows).distinct(), conv_skew, ["rank", "json"]
    )
    parts = numbered_messages.groupBy(
        "conv_id", floor(col("pos") / messages_per_part).alias("part")
    )
    sorted_json = sort_array(collect_list(struct("pos", "json")))["json"]
    return parts.agg(
        count("*").alias("n_messages"),
        count_if("is_call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), concat_ws(",", sorted_json), lit("]}")).alias(
            "json"
        ),
    )


def _deduplicate_results(results: DataFrame) -> DataFrame:
    """Keep the minimum `content` per call id and flag conflicts as `disputed`. Null ids are deduplicated by content."""
    digest = xxhash64("content")
    by_id = results.groupBy(
        *_CALL_KEYS, when(col("call_id").isNull(), digest).alias("apart")
    )
    return by_id.agg(
        F.min("content").alias("content"),
        (F.min(digest) < F.max(digest)).alias("disputed"),
    ).drop("apart")


def _hash_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join `lookup_df` to `df` with a shuffle hash join.

    `lookup_df` has one row per call id, so its hash tables are balanced and Spark can split skewed partitions of `df`.
    """
    build_side = lookup_df.withColumnsRenamed(
        {"conv_id": "other_conv", "call_id": "other_call"}
    ).hint("shuffle_hash")
    join_condition = col("conv_id").eqNullSafe(col("other_conv")) & (
        col("call_id") == col("other_call")
    )
    return df.join(build_side, join_condition, "left").drop("other_conv", "other_call")


def _build_problems_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _validate_arguments(calls: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    def validate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *call_fields, name, raw_arguments in rows:
            problems = [] if name in schemas else ["unknown_tool"]
            try:
                parsed = parse_json(raw_arguments or "")
                arguments = canonical(parsed)
                problems += [
                    f"invalid_arguments {violation}"
                    for violation in iter_violations(parsed, schemas.get(name, True))
                ]
            except (ValueError, ArithmeticError, RecursionError):
                arguments = canonical(raw_arguments)
                problems.append("malformed_arguments")
            yield *call_fields, name, arguments, problems

    projected = calls.select(*TURN_KEYS, "call_id", "depends_on", "name", "arguments")
    return map_rows(
        projected,
        validate_partition,
        f"{projected.schema.toNullable().toDDL()}, problems array<string>",
    ).distinct()


def _resolve_dependencies(calls: DataFrame, id_stats: DataFrame) -> DataFrame:
    """Compute the topological `level` and dependency flags of each call that has dependencies.

    The flags mark a dependency that does not exist (`unknown`), is in a `later` turn, or is in the same turn (`waits`).
    """
    key_cols = [*TURN_KEYS, "call_id"]
    dependencies = calls.select(*key_cols, explode("depends_on").alias("needs"))
    edges = materialize(
        lookup_join(
            dependencies,
            id_stats.withColumnRenamed("call_id", "needs"),
            ["conv_id", "needs"],
        )
    )
    same_turn = col("uses").isNotNull() & col("first_turn").eqNullSafe(col("turn"))
    flags = edges.groupBy(key_cols).agg(
        bool_or(col("uses").isNull()).alias("unknown"),
        bool_or(col("first_turn") > col("turn")).alias("later"),
        bool_or(same_turn).alias("waits"),
    )
    return materialize(
        lookup_join(
            flags,
            compute_call_levels(edges.filter(same_turn).select(*key_cols, "needs")),
            key_cols,
        )
    )


def _build_message_rows(messages: DataFrame, linked_calls: DataFrame) -> DataFrame:
    """Return one row per output message, with its `json` and its sort key within the conversation (`rank`)."""
    text_messages = messages.select(
        *TURN_KEYS, "role", col("text").alias("content")
    ).withColumn("spoken", lit(True))
    combined = linked_calls.unionByName(text_messages, allowMissingColumns=True)
    problem_types = transform(
        "problems", lambda problem: substring_index(problem, " ", 1)
    )
    key_cols = ["conv_id", "turn", "level", "call_id", "spoken"]
    projected = combined.select(
        *key_cols,
        problem_types.alias("problems"),
        "called",
        "answered",
        "role",
        "name",
        "arguments",
        "content",
    )

    def serialise_messages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (
            *keys,
            call_id,
            has_text,
            problems,
            has_call,
            has_result,
            role,
            name,
            arguments,
            content,
        ) in rows:
            base_row = (*keys, call_id, bool(has_text), problems or [])
            if has_call:
                call_json = f'{{"arguments":{arguments},"id":{canonical(call_id)},"name":{canonical(name)}}}'
                yield *base_row, True, f'{{"role":"assistant","tool_calls":[{call_json}]}}'
            if has_result:
                yield *base_row, False, canonical(
                    {"role": "tool", "tool_call_id": call_id, "content": content}
                )
            if has_text:
                yield *base_row, False, canonical({"role": role, "content": content})

    schema = f"{projected.select(*key_cols, 'problems').schema.toNullable().toDDL()}, is_call boolean, json string"
    turn, level = col("turn"), col("level")
    sort_keys = (
        turn.isNull(),
        turn,
        col("spoken"),
        level.isNull(),
        level,
        ~col("is_call"),
        col("call_id"),
    )
    rank = struct(*(sort_key.alias(f"by{i}") for i, sort_key in enumerate(sort_keys)))
    return map_rows(projected, serialise_messages, schema).select(
        "conv_id", rank.alias("rank"), "is_call", "problems", "json"
    )

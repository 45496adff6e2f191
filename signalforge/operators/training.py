"""Training data: token counts, sequence packing, recovering truths from rendered examples, grading
student answers, mining hard negatives and assembling the next training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalforge.functions import json as J
from signalforge.functions.templates import CHAT_ASSISTANT_OPEN, EOT, HEADER_ASSISTANT_OPEN, IM_END
from signalforge.functions.text import whitespace_token_count
from signalforge.operators.completions import signal_objects, split_reasoning

MAX_BLOCK_TOKENS = 2048
DEFAULT_SHARD_SIZE = 250
TOLERANCE = 0.5
TRAIN_FILE = "train.jsonl"
VALID_FILE = "valid.jsonl"


def count_tokens(examples: DataFrame, text: str = "text", tokenizer=None) -> DataFrame:
    """Add ``n_tokens``. Without a tokenizer the count is the number of maximal runs of characters
    other than space, tab, newline and carriage return (a built-in expression). A tokenizer factory
    (a picklable callable returning ``str -> int``) is loaded once per Python worker and applied to
    Arrow batches."""
    if tokenizer is None:
        return examples.withColumn("n_tokens", whitespace_token_count(text))
    from signalforge.operators.models import token_count_udf

    return examples.withColumn("n_tokens", token_count_udf(tokenizer)(F.col(text)))


def assign_blocks(counted: DataFrame, shard_size: int = DEFAULT_SHARD_SIZE, max_tokens: int = MAX_BLOCK_TOKENS,
                  within: Sequence[str] = (), order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Next-fit packing in file order within shards of ``shard_size`` consecutive lines.

    Adds ``shard`` and ``block_id``: an example joins the current block unless the block is non-empty
    and ``used + n > max_tokens``; then a new block starts with it. An exact fit stays, an oversized
    example gets its own block and no block is empty. Rows that differ in a column of ``within`` are packed
    apart; ``order`` tells the rows of a shard apart. Packing is sequential, so each shard's counts are folded
    with the ``aggregate`` higher-order function on the JVM; shards are defined by line numbers, so results
    do not depend on partitioning.
    """
    shards = counted.withColumn("shard", F.floor(F.col("line_no") / F.lit(shard_size)).cast("bigint"))
    tokens = F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n")
    grouped = shards.groupBy(*within, "shard").agg(F.array_sort(F.collect_list(F.struct(*order, tokens))).alias("_items"))
    blocks = F.expr(
        f"""aggregate(_items, named_struct('used', 0L, 'block', -1, 'out', cast(array() as array<int>)),
              (acc, x) -> CASE WHEN acc.block >= 0 AND acc.used + x.n <= {max_tokens}
                THEN named_struct('used', acc.used + x.n, 'block', acc.block, 'out', concat(acc.out, array(acc.block)))
                ELSE named_struct('used', x.n, 'block', acc.block + 1, 'out', concat(acc.out, array(acc.block + 1)))
              END,
              acc -> acc.out)"""
    )
    placed = grouped.withColumn("_blocks", blocks).select(*within, "shard", F.explode(F.arrays_zip("_items", "_blocks")).alias("_p"))
    assigned = placed.select(*within, "shard", *[f"_p._items.{c}" for c in order], F.col("_p._blocks").alias("block_id"))
    return shards.join(assigned, [*within, "shard", *order])


def build_blocks(packed: DataFrame, max_tokens: int = MAX_BLOCK_TOKENS, within: Sequence[str] = (),
                 order: Sequence[str] = ("line_no",)) -> DataFrame:
    """One row per (shard, block): texts in line order, each followed by a newline; token totals
    exclude those newlines. A block holds at most ``max_tokens`` tokens or one oversized example, so
    each group is bounded."""
    texts = F.array_sort(F.collect_list(F.struct(*order, "text")))
    return (
        packed.groupBy(*within, "shard", "block_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_examples"),
            F.sum("n_tokens").cast("bigint").alias("n_tokens"),
            F.array_join(F.transform(texts, lambda x: F.concat(x["text"], F.lit("\n"))), "").alias("text"),
        )
        .withColumn("oversized", F.col("n_tokens") > F.lit(max_tokens))
        .select(*within, "shard", F.col("block_id").cast("int").alias("block_id"), "n_examples", "n_tokens", "oversized", "text")
    )


def pack_examples(examples: DataFrame, shard_size: int = DEFAULT_SHARD_SIZE, max_tokens: int = MAX_BLOCK_TOKENS, tokenizer=None,
                  order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Training examples (``line_no``, ``text``) packed into token-limited blocks, in ``order`` within a shard."""
    counted = count_tokens(examples.select(*order, "text"), tokenizer=tokenizer)
    return build_blocks(assign_blocks(counted, shard_size, max_tokens, order=order), max_tokens, order=order)


def packing_report(blocks: DataFrame, max_tokens: int = MAX_BLOCK_TOKENS) -> DataFrame:
    """Per shard: examples, blocks, oversized blocks, tokens and fill ratio."""
    return blocks.groupBy("shard").agg(
        F.sum("n_examples").cast("bigint").alias("n_examples"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(F.col("oversized"), 1)).alias("n_oversized"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
    ).withColumn("fill_ratio", (F.col("n_tokens") / (F.col("n_blocks") * F.lit(max_tokens))).cast("double"))


def _after(text: Column, marker: str) -> tuple[Column, Column]:
    pos = F.instr(text, marker)
    prompt = F.substring(text, F.lit(1), pos - 1 + F.lit(len(marker)))
    rest = F.substring(text, pos + F.lit(len(marker)), F.lit(2**31 - 1))
    return prompt, rest


def split_examples(examples: DataFrame) -> DataFrame:
    """Recover the template, prompt, answer and the true per-ticker sentiments of rendered examples.

    The header template is recognised by its assistant header (prompt up to and including it, answer
    without end-of-turn markers); the chat template by its open assistant turn (answer without turn-end
    markers). The truth is the answer read like a model reply: readable when it parses strictly as an
    object or array of objects and every object has a string ticker and a JSON-number sentiment.
    """
    text = F.col("text")
    h_prompt, h_rest = _after(text, HEADER_ASSISTANT_OPEN)
    c_prompt, c_rest = _after(text, CHAT_ASSISTANT_OPEN)
    is_header = F.instr(text, HEADER_ASSISTANT_OPEN) > 0
    is_chat = F.instr(text, CHAT_ASSISTANT_OPEN) > 0
    staged = examples.select(
        "*",
        F.when(is_header, "header").when(is_chat, "chat").alias("template"),
        F.when(is_header, h_prompt).when(is_chat, c_prompt).alias("prompt"),
        F.when(is_header, F.replace(h_rest, F.lit(EOT), F.lit(""))).when(is_chat, F.replace(c_rest, F.lit(IM_END), F.lit(""))).alias("answer"),
    )
    return with_truth(staged)


def with_signals(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the signal objects of ``text`` read like a model reply (reasoning blocks removed,
    strict JSON, an object or an array of objects), or null when that reading fails. Parses once."""
    _, body = split_reasoning(F.col(text))
    parsed = J.with_strict_json(df, body, "_sv", df.columns)
    return J.compute_once(parsed, signal_objects(F.col("_sv")), name, df.columns + ["_sv"])


def with_truth(staged: DataFrame) -> DataFrame:
    sig = with_signals(staged, "answer", "_truth").drop("_sv")
    tickers = F.transform("_truth", lambda x: J.string_field(x, "ticker"))
    sentiments = F.transform("_truth", lambda x: J.number_field(x, "sentiment"))
    readable = (
        F.col("_truth").isNotNull()
        & F.forall(tickers, lambda t: t.isNotNull())
        & F.forall(sentiments, lambda s: s.isNotNull())
    )
    return (
        sig.withColumn("truth_readable", F.coalesce(readable, F.lit(False)))
        .withColumn("true_tickers", F.when(F.col("truth_readable"), tickers))
        .withColumn("true_sentiments", F.when(F.col("truth_readable"), sentiments))
        .drop("_truth")
    )


def grade(truths: DataFrame, response: str = "response") -> DataFrame:
    """Grade answers against truths with the 0.5 tolerance (an error of exactly 0.5 passes).

    Adds ``prediction_valid`` and ``failed`` (null when the truth is unreadable). Header template: the
    prediction must be a single object whose JSON-number sentiment is within tolerance of the true one;
    the ticker is not compared. Chat template: an object counts as a one-element array, and for every
    true (ticker, sentiment) the first predicted object with that exact ticker must have a JSON-number
    sentiment within tolerance. Invalid predictions fail.
    """
    staged = with_signals(truths, response, "_arr")
    staged = staged.withColumn("_pred", F.struct(F.col("_arr").alias("arr"), F.when(J.is_object(F.col("_sv")), F.col("_sv")).alias("obj")))
    staged = staged.drop("_arr", "_sv")
    pred = F.col("_pred")
    single = pred["obj"]
    header_ok = single.isNotNull() & (F.abs(J.number_field(single, "sentiment") - F.get(F.col("true_sentiments"), 0)) <= TOLERANCE)
    pairs = F.arrays_zip(F.col("true_tickers").alias("t"), F.col("true_sentiments").alias("s"))

    def matches(e):
        first = F.get(F.filter(pred["arr"], lambda p: J.string_field(p, "ticker") == e["t"]), 0)
        return F.coalesce(F.abs(J.number_field(first, "sentiment") - e["s"]) <= TOLERANCE, F.lit(False))

    chat_ok = F.forall(pairs, matches)
    valid = pred["arr"].isNotNull()
    ok = F.when(F.col("template") == "header", F.coalesce(header_ok, F.lit(False))).otherwise(F.coalesce(chat_ok, F.lit(False)))
    return (
        staged.withColumn("prediction_valid", valid)
        .withColumn("failed", F.when(F.col("truth_readable"), ~(valid & ok)))
        .drop("_pred")
    )


def latest_outputs(outputs: DataFrame, version: str | None = None) -> DataFrame:
    """Per (example, model version): the output with the greatest (generated_ts, output_id)."""
    if version is not None:
        outputs = outputs.where(F.col("model_version") == version)
    cols = ["output_id", "generated_ts", "response"]
    return (
        outputs.groupBy("example_id", "model_version")
        .agg(F.max_by(F.struct(*cols), F.struct("generated_ts", "output_id")).alias("_o"))
        .select("example_id", "model_version", *[F.col(f"_o.{c}").alias(c) for c in cols])
    )


def validation_examples(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("file") == VALID_FILE)


def graded_validation(examples: DataFrame, outputs: DataFrame, version: str, truths: DataFrame | None = None) -> DataFrame:
    """Validation examples with their truth, joined to the version's latest output and graded.
    Examples without an output keep a null grade (left join). ``truths`` may pass the validation
    examples already split, when several versions are graded."""
    truths = split_examples(validation_examples(examples)) if truths is None else truths
    latest = latest_outputs(outputs, version).select("example_id", "output_id", "response")
    joined = truths.join(latest, "example_id", "left")
    return grade(joined).withColumn("failed", F.when(F.col("output_id").isNotNull(), F.col("failed"))).withColumn(
        "has_output", F.col("output_id").isNotNull()
    )


def hard_negatives(graded: DataFrame) -> DataFrame:
    """The original, correctly labelled examples the model got wrong."""
    return graded.where(F.col("failed") == F.lit(True)).select("example_id", "line_no", "text")


MINING_METRICS = ["examples", "no_output", "unreadable_truth", "graded", "failed", "passed"]


def mining_report(graded: DataFrame) -> DataFrame:
    has, readable, failed = F.col("has_output"), F.col("truth_readable"), F.col("failed")
    counts = graded.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count(F.when(~has, 1)).alias("no_output"),
        F.count(F.when(has & ~readable, 1)).alias("unreadable_truth"),
        F.count(F.when(has & readable, 1)).alias("graded"),
        F.count(F.when(has & readable & failed, 1)).alias("failed"),
        F.count(F.when(has & readable & ~failed, 1)).alias("passed"),
    )
    return stack_metrics(counts, MINING_METRICS)


def stack_metrics(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (metric, n) rows."""
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return one_row.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, n)").select("metric", F.col("n").cast("bigint"))


def next_training_set(examples: DataFrame, mined: DataFrame) -> DataFrame:
    """Training examples plus mined hard negatives as 'train'; the remaining validation examples as
    'valid'. Identical texts are not merged, and no example lands in both splits."""
    hard_ids = mined.select("example_id", F.lit(True).alias("_hard"))
    tagged = examples.join(hard_ids, "example_id", "left")
    is_train = F.col("file") == TRAIN_FILE
    hard = F.coalesce(F.col("_hard"), F.lit(False))
    return tagged.select(
        "example_id",
        F.when(is_train | hard, "train").otherwise("valid").alias("split"),
        F.when(is_train, "train").when(hard, "hard_negative").otherwise("valid").alias("origin"),
        "text",
    )


def second_round_set(examples: DataFrame, mined: DataFrame) -> DataFrame:
    """:func:`next_training_set` with validation kept unseen: examples whose text is now trained on are 'dropped'."""
    lines = examples.select("example_id", "line_no")
    split = next_training_set(examples, mined).join(lines, "example_id")
    trained = split.where("split = 'train'").select("text", F.lit(True).alias("_trained")).distinct()
    seen = (F.col("split") == "valid") & F.col("_trained").isNotNull()
    return split.join(trained, "text", "left").withColumn("split", F.when(seen, "dropped").otherwise(F.col("split"))).drop("_trained")


def contaminated_validation(examples: DataFrame) -> DataFrame:
    """Validation examples whose exact text occurs in the training file, with the number of copies.
    Training texts are counted first (a map-side combined aggregate), then joined on the text."""
    train = examples.where(F.col("file") == TRAIN_FILE).groupBy("text").agg(F.count(F.lit(1)).alias("n_train_copies"))
    return validation_examples(examples).join(train, "text").select("example_id", "n_train_copies")


def best_checkpoints(log: DataFrame) -> DataFrame:
    """Per run: the evaluated iteration with the lowest validation loss (smallest iteration on ties).

    The latest line per (run, iteration) supersedes earlier ones (a resumed run), exact copies count
    once, and null or NaN validation losses are not evaluations.
    """
    latest = log.groupBy("run_id", "iteration").agg(
        F.max_by(F.struct("train_loss", "val_loss"), F.col("logged_ts")).alias("_l")
    ).select("run_id", "iteration", "_l.train_loss", "_l.val_loss")
    evaluated = latest.where(F.col("val_loss").isNotNull() & ~F.isnan("val_loss"))
    return evaluated.groupBy("run_id").agg(
        F.min_by(F.struct("iteration", "val_loss", "train_loss"), F.struct("val_loss", "iteration")).alias("_b"),
        F.count(F.lit(1)).alias("n_evaluations"),
    ).select(
        "run_id",
        F.col("_b.iteration").alias("best_iteration"),
        F.col("_b.val_loss").alias("best_val_loss"),
        F.col("_b.train_loss").alias("train_loss_at_best"),
        "n_evaluations",
    )

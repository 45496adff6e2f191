"""Jobs that prepare, pack, grade and mine training data, and pick checkpoints."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.functions.merges import merge_tokenizer
from signalforge.functions.templates import DEFAULT_SCORING_INSTRUCTION, DEFAULT_TEACHER_INSTRUCTION
from signalforge.operators import baseline, distill, packing, signals, training
from signalforge.plans.sql_fragments import PY_WS, parsed_replies_cte
from signalforge.sources.sinks import append_table, new_run, write_json_lines, write_table
from signalforge.session import materialize, work_dir
from signalforge.sources.storage import table_exists
from signalforge.sources.tables import read_table


def _examples(spark, tables_dir):
    return read_table(spark, tables_dir, "chat_examples")


def _outputs(spark, tables_dir):
    return read_table(spark, tables_dir, "student_outputs")


def example_token_counts(spark: SparkSession, tables_dir: str, tokenizer=None) -> DataFrame:
    """Token count of every rendered example (default counter: runs of non-separator characters)."""
    return training.count_tokens(_examples(spark, tables_dir), tokenizer=tokenizer).select("example_id", "file", "n_tokens")


EXAMPLE_TOKEN_COUNTS_SQL = """
SELECT example_id, file, len(regexp_extract_all(text, '[^ \\t\\n\\r]+'))::BIGINT AS n_tokens FROM chat_examples"""


def _train_examples(spark, tables_dir):
    return _examples(spark, tables_dir).where(F.col("file") == training.TRAIN_FILE)


def training_blocks_build(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, shard_size: int = training.DEFAULT_SHARD_SIZE,
    max_tokens: int = training.MAX_BLOCK_TOKENS, tokenizer=None, order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Training examples packed in file order into blocks of at most ``max_tokens`` tokens, written as a table
    and as JSON Lines with a ``text`` field, with the packing report beside them. They replace those of the
    last run under ``output_dir`` (default: a new folder under the checkpoint folder)."""
    blocks = training.pack_examples(_train_examples(spark, tables_dir), shard_size, max_tokens, tokenizer, order)
    with new_run(spark, output_dir or work_dir(spark, "training_blocks")) as run:
        table = write_table(blocks, f"{run}/training_blocks")
        write_json_lines(table.select("text"), f"{run}/training_blocks_jsonl")
        write_table(training.packing_report(table, max_tokens), f"{run}/packing_report")
    return table


def whole_file_packing(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_tokens: int = training.MAX_BLOCK_TOKENS, tokenizer=None,
) -> DataFrame:
    """The training file packed in its own order, as one sequence, into blocks of at most ``max_tokens`` tokens.

    Blocks are written as a table and, in order, as JSON Lines with a ``text`` field, with the number of examples and
    blocks beside them. They replace those of the last run under ``output_dir`` (default: a new folder under the
    checkpoint folder). Unlike :func:`training_blocks_build` no block ends early at a shard's end."""
    with new_run(spark, output_dir or work_dir(spark, "whole_file_packing")) as run:
        blocks = write_table(packing.pack_in_order(_train_examples(spark, tables_dir), max_tokens=max_tokens, tokenizer=tokenizer), f"{run}/blocks")
        write_json_lines(blocks.orderBy("block_id").select("text"), f"{run}/blocks_jsonl")
        write_table(blocks.agg(F.coalesce(F.sum("n_examples"), F.lit(0)).alias("n_examples"), F.count("*").alias("n_blocks")), f"{run}/report")
    return blocks


WHOLE_FILE_PACKING_SQL = """WITH RECURSIVE ex AS (
  SELECT text, len(regexp_extract_all(text, '[^ \t\n\r]+')) AS n, row_number() OVER w AS i,
         sum(len(regexp_extract_all(text, '[^ \t\n\r]+'))) OVER w AS upto
  FROM chat_examples WHERE file = 'train.jsonl' WINDOW w AS (ORDER BY line_no, example_id ROWS UNBOUNDED PRECEDING)
),
starts AS (
  SELECT 0::BIGINT AS block_id, min(i) AS i FROM ex HAVING count(*) > 0
  UNION ALL
  SELECT s.block_id + 1, min(e.i) FROM starts s JOIN ex b ON b.i = s.i JOIN ex e ON e.i > s.i AND e.upto - b.upto + b.n > 2048
  GROUP BY s.block_id
)
SELECT s.block_id, count(*) AS n_examples, sum(e.n)::BIGINT AS n_tokens, sum(e.n) > 2048 AS oversized,
       string_agg(e.text || chr(10), '' ORDER BY e.i) AS text
FROM ex e ASOF JOIN starts s ON e.i >= s.i GROUP BY s.block_id"""


def packing_with_tokenizer(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, tokenizer=None, max_tokens: int = training.MAX_BLOCK_TOKENS,
) -> DataFrame:
    """:func:`training_blocks_build` with blocks as long as a subword tokenizer counts them, and each block's
    fill. ``tokenizer`` is a factory of ``text -> number of tokens`` (default: the one in ``token_merges``)."""
    tokenizer = tokenizer or merge_tokenizer(read_table(spark, tables_dir, "token_merges"))
    blocks = training_blocks_build(spark, tables_dir, output_dir, max_tokens=max_tokens, tokenizer=tokenizer, order=("line_no", "example_id"))
    return blocks.select(*blocks.columns[:-1], (F.col("n_tokens") / max_tokens).alias("fill_ratio"), "text")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: examples, blocks, oversized blocks, tokens and fill ratio of the packed training set."""
    blocks = training.pack_examples(_train_examples(spark, tables_dir))
    return training.packing_report(blocks)


def split_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt, answer and true per-ticker sentiments recovered from each rendered example."""
    return training.split_examples(_examples(spark, tables_dir)).select(
        "example_id", "template", "prompt", "answer", "truth_readable", "true_tickers", "true_sentiments"
    )


_HDR = "'<|start_header_id|>assistant<|end_header_id|>' || chr(10) || chr(10)"
_CHT = "'<|im_start|>assistant' || chr(10)"

_SPLIT_CTE = f"""
_ex AS (
  SELECT *, CASE WHEN contains(text, {_HDR}) THEN 'header' WHEN contains(text, {_CHT}) THEN 'chat' END AS template,
         CASE WHEN contains(text, {_HDR}) THEN {_HDR} WHEN contains(text, {_CHT}) THEN {_CHT} END AS mk
  FROM chat_examples
),
_ex2 AS (
  SELECT *, CASE WHEN mk IS NOT NULL THEN substr(text, 1, strpos(text, mk) - 1 + length(mk)) END AS prompt,
         CASE WHEN template = 'header' THEN replace(substr(text, strpos(text, mk) + length(mk)), '<|eot_id|>', '')
              WHEN template = 'chat' THEN replace(substr(text, strpos(text, mk) + length(mk)), '<|im_end|>', '') END AS answer,
         200 AS http_status, answer AS completion
  FROM _ex
),
_ex3 AS (SELECT * REPLACE (answer AS completion) FROM _ex2),
{parsed_replies_cte('_ex3')},
truth AS (
  SELECT example_id, file, line_no, text, template, prompt, answer,
    CASE WHEN status = 'parsed'
          AND len(list_filter(sigs, lambda x: coalesce(json_type(x, '$.ticker'), '') <> 'VARCHAR')) = 0
          AND len(list_filter(sigs, lambda x: coalesce(json_type(x, '$.sentiment'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) = 0
         THEN true ELSE false END AS truth_readable,
    sigs
  FROM parsed WHERE mk IS NOT NULL OR true
),
truth2 AS (
  SELECT *, CASE WHEN truth_readable THEN list_transform(sigs, lambda x: x->>'$.ticker') END AS true_tickers,
            CASE WHEN truth_readable THEN list_transform(sigs, lambda x: (x->>'$.sentiment')::DOUBLE) END AS true_sentiments
  FROM truth
)"""

SPLIT_EXAMPLES_SQL = f"""WITH {_SPLIT_CTE}
SELECT example_id, template, prompt, answer, truth_readable, true_tickers, true_sentiments FROM truth2"""


def grade_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded student answer graded against its example's truth (0.5 tolerance)."""
    truths = training.split_examples(_examples(spark, tables_dir)).select(
        "example_id", "template", "truth_readable", "true_tickers", "true_sentiments"
    )
    joined = _outputs(spark, tables_dir).join(truths, "example_id")
    return training.grade(joined).select(
        "output_id", "example_id", "model_version", "template", "truth_readable", "prediction_valid", "failed"
    )


def _grade_sql(outputs: str) -> str:
    """DuckDB grading of ``outputs`` (output_id, example_id, model_version, response) against truths."""
    return f"""WITH {_SPLIT_CTE},
_o AS (SELECT output_id, example_id, model_version, 200 AS http_status, response AS completion FROM {outputs}),
{parsed_replies_cte('_o').replace('_called', '_pcalled').replace('_split', '_psplit').replace('_checked', '_pchecked').replace('parsed AS', 'pparsed AS').replace('FROM parsed', 'FROM pparsed').replace('_elems', '_pelems').replace('exploded AS', 'pexploded AS')},
g AS (
  SELECT p.output_id, p.example_id, p.model_version, t.template, t.truth_readable, p.status = 'parsed' AS prediction_valid,
    CASE WHEN NOT t.truth_readable THEN NULL
         WHEN p.status <> 'parsed' THEN true
         WHEN t.template = 'header' THEN NOT coalesce(json_type(p.bj) = 'OBJECT'
              AND json_type(p.bj, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND abs((p.bj->>'$.sentiment')::DOUBLE - t.true_sentiments[1]) <= 0.5, false)
         ELSE NOT coalesce(list_bool_and(list_transform(list_zip(t.true_tickers, t.true_sentiments), lambda e:
              coalesce(json_type(list_filter(p.sigs, lambda s: json_type(s, '$.ticker') = 'VARCHAR' AND s->>'$.ticker' = e[1])[1], '$.sentiment')
                         IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       AND abs((list_filter(p.sigs, lambda s: json_type(s, '$.ticker') = 'VARCHAR' AND s->>'$.ticker' = e[1])[1]->>'$.sentiment')::DOUBLE - e[2]) <= 0.5,
                       false))), true)
    END AS failed
  FROM pparsed p JOIN truth2 t USING (example_id)
)"""


GRADE_PREDICTIONS_SQL = _grade_sql("student_outputs") + "\nSELECT * FROM g"


def validation_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation examples whose exact text also occurs in the training file."""
    return training.contaminated_validation(_examples(spark, tables_dir))


VALIDATION_CONTAMINATION_SQL = """
SELECT v.example_id, count(*) AS n_train_copies
FROM chat_examples v JOIN chat_examples t ON v.text = t.text AND t.file = 'train.jsonl'
WHERE v.file = 'valid.jsonl' GROUP BY v.example_id"""


def hard_negative_mining_run(
    spark: SparkSession, tables_dir: str, model_version: str = "v1", output_dir: str | None = None
) -> DataFrame:
    """Validation examples the model version gets wrong (original, correctly labelled rows), written as JSON
    Lines with the run report, which counts unreadable truths separately, beside them. They replace those of
    the last run under ``output_dir`` (default: a new folder under the checkpoint folder)."""
    graded = training.graded_validation(_examples(spark, tables_dir), _outputs(spark, tables_dir), model_version)
    with new_run(spark, output_dir or work_dir(spark, "hard_negative_mining")) as run:
        graded = write_table(graded.drop("true_tickers", "true_sentiments"), f"{run}/graded_validation")
        mined = write_table(training.hard_negatives(graded), f"{run}/hard_negatives_table")
        write_json_lines(mined, f"{run}/hard_negatives")
        write_table(training.mining_report(graded), f"{run}/mining_report")
    return mined


def _latest_sql(version: str) -> str:
    return f"""(SELECT output_id, example_id, model_version, response FROM (
  SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY generated_ts DESC, output_id DESC) AS rn
  FROM student_outputs WHERE model_version = '{version}') WHERE rn = 1)"""


HARD_NEGATIVE_MINING_RUN_SQL = _grade_sql(_latest_sql("v1")) + """
SELECT c.example_id, c.line_no, c.text FROM g JOIN chat_examples c USING (example_id)
WHERE c.file = 'valid.jsonl' AND g.failed"""


def mining_run_report(spark: SparkSession, tables_dir: str, model_version: str = "v1") -> DataFrame:
    """Validation examples read, without output, with unreadable truth, graded, failed and passed."""
    graded = training.graded_validation(_examples(spark, tables_dir), _outputs(spark, tables_dir), model_version)
    return training.mining_report(graded)


MINING_RUN_REPORT_SQL = _grade_sql(_latest_sql("v1")) + """,
v AS (
  SELECT c.example_id, t.truth_readable, g.output_id IS NOT NULL AS has, g.failed
  FROM chat_examples c JOIN truth2 t USING (example_id) LEFT JOIN g USING (example_id) WHERE c.file = 'valid.jsonl'
)
SELECT 'examples' AS metric, count(*) AS n FROM v
UNION ALL SELECT 'no_output', count(*) FILTER (WHERE NOT has) FROM v
UNION ALL SELECT 'unreadable_truth', count(*) FILTER (WHERE has AND NOT truth_readable) FROM v
UNION ALL SELECT 'graded', count(*) FILTER (WHERE has AND truth_readable) FROM v
UNION ALL SELECT 'failed', count(*) FILTER (WHERE has AND truth_readable AND failed) FROM v
UNION ALL SELECT 'passed', count(*) FILTER (WHERE has AND truth_readable AND NOT failed) FROM v"""


def hard_negative_rounds(spark: SparkSession, tables_dir: str, first: str = "v1", second: str = "v2") -> DataFrame:
    """Which validation failures the next model version fixed, kept or newly introduced."""
    examples, outputs = _examples(spark, tables_dir), _outputs(spark, tables_dir)
    truths = materialize(training.split_examples(training.validation_examples(examples)))
    a = training.graded_validation(examples, outputs, first, truths).where(F.col("has_output") & F.col("truth_readable"))
    b = training.graded_validation(examples, outputs, second, truths).where(F.col("has_output") & F.col("truth_readable"))
    both = a.select("example_id", F.col("failed").alias("failed_v1")).join(
        b.select("example_id", F.col("failed").alias("failed_v2")), "example_id"
    )
    outcome = (
        F.when(F.col("failed_v1") & ~F.col("failed_v2"), "fixed")
        .when(F.col("failed_v1") & F.col("failed_v2"), "still_failing")
        .when(~F.col("failed_v1") & F.col("failed_v2"), "regressed")
        .otherwise("passing")
    )
    return both.withColumn("outcome", outcome)


HARD_NEGATIVE_ROUNDS_SQL = f"""WITH g1 AS ({_grade_sql(_latest_sql('v1'))} SELECT * FROM g),
g2 AS ({_grade_sql(_latest_sql('v2'))} SELECT * FROM g)
SELECT example_id, g1.failed AS failed_v1, g2.failed AS failed_v2,
  CASE WHEN g1.failed AND NOT g2.failed THEN 'fixed' WHEN g1.failed AND g2.failed THEN 'still_failing'
       WHEN NOT g1.failed AND g2.failed THEN 'regressed' ELSE 'passing' END AS outcome
FROM g1 JOIN g2 USING (example_id) JOIN chat_examples c USING (example_id)
WHERE c.file = 'valid.jsonl' AND g1.truth_readable"""


def next_training_set(spark: SparkSession, tables_dir: str, model_version: str = "v1", output_dir: str | None = None) -> DataFrame:
    """Mined hard negatives moved into the next training set and out of validation; the train and
    valid sets are written as JSON Lines and replace those of the last run under ``output_dir`` (default: a new
    folder under the checkpoint folder)."""
    examples = _examples(spark, tables_dir)
    mined = training.hard_negatives(training.graded_validation(examples, _outputs(spark, tables_dir), model_version))
    result = training.next_training_set(examples, mined)
    with new_run(spark, output_dir or work_dir(spark, "next_training_set")) as run:
        table = write_table(result, f"{run}/next_training_set", partition_by=["split"]).select(*result.columns)
        for split in ("train", "valid"):
            write_json_lines(table.where(F.col("split") == split).select("example_id", "origin", "text"), f"{run}/{split}_jsonl")
    return table


NEXT_TRAINING_SET_SQL = HARD_NEGATIVE_MINING_RUN_SQL.replace(
    "SELECT c.example_id, c.line_no, c.text FROM g JOIN chat_examples c USING (example_id)\nWHERE c.file = 'valid.jsonl' AND g.failed",
    """, hard AS (SELECT c.example_id FROM g JOIN chat_examples c USING (example_id) WHERE c.file = 'valid.jsonl' AND g.failed)
SELECT example_id,
  CASE WHEN file = 'train.jsonl' OR example_id IN (SELECT example_id FROM hard) THEN 'train' ELSE 'valid' END AS split,
  CASE WHEN file = 'train.jsonl' THEN 'train' WHEN example_id IN (SELECT example_id FROM hard) THEN 'hard_negative' ELSE 'valid' END AS origin,
  text
FROM chat_examples""",
)


def checkpoint_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fine-tuning run, the checkpoint iteration with the lowest validation loss."""
    return training.best_checkpoints(read_table(spark, tables_dir, "training_log"))


CHECKPOINT_SELECTION_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, iteration ORDER BY logged_ts DESC) AS rn FROM training_log) WHERE rn = 1
),
ev AS (SELECT * FROM latest WHERE val_loss IS NOT NULL AND NOT isnan(val_loss))
SELECT run_id, arg_min(iteration, (val_loss, iteration)) AS best_iteration, min(val_loss) AS best_val_loss,
       arg_min(train_loss, (val_loss, iteration)) AS train_loss_at_best, count(*) AS n_evaluations
FROM ev GROUP BY run_id"""


def distill_head_sample(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The first ``n`` training texts by id: the distillation batch."""
    return distill.head_sample(read_table(spark, tables_dir, "corpus_texts"), n)


DISTILL_HEAD_SAMPLE_SQL = "SELECT * FROM corpus_texts WHERE split = 'train' ORDER BY text_id LIMIT 500"


def split_train_valid(spark: SparkSession, tables_dir: str, valid_fraction: float = 1 / 6) -> DataFrame:
    """Training texts split into 'train' and 'valid' by a hash of the text, so copies share a side."""
    return distill.split_train_valid(read_table(spark, tables_dir, "corpus_texts"), valid_fraction)


def teacher_requests(spark: SparkSession, tables_dir: str, instruction: str = DEFAULT_TEACHER_INSTRUCTION) -> DataFrame:
    """System and user messages sent to the teacher model for each training text."""
    return distill.teacher_requests(read_table(spark, tables_dir, "corpus_texts"), instruction)


def teacher_requests_sql(instruction: str = DEFAULT_TEACHER_INSTRUCTION) -> str:
    lit = instruction.replace("'", "''").replace("\n", "' || chr(10) || '")
    return f"""SELECT text_id, [{{'role': 'system', 'content': '{lit}'}}, {{'role': 'user', 'content': 'Input: ' || text}}] AS messages,
       0.2::DOUBLE AS temperature
FROM corpus_texts WHERE split = 'train' AND text IS NOT NULL"""


TEACHER_REQUESTS_SQL = teacher_requests_sql()


def teacher_reply_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each teacher reply separated into the student's input and the answer; replies without a
    reasoning block are not accepted."""
    return distill.split_teacher_replies(read_table(spark, tables_dir, "teacher_replies")).select(
        "reply_id", "text_id", "accepted", "input_text", "answer"
    )


_REPLY_SPLIT_CTE = f"""
_rs AS (SELECT *, string_split(trim(reply, {PY_WS}), '<think>') AS pieces FROM teacher_replies WHERE reply IS NOT NULL),
rsplit AS (
  SELECT reply_id, text_id, requested_ts, len(pieces) >= 2 AS accepted,
         CASE WHEN len(pieces) >= 2 THEN trim(replace(pieces[1], '[Augmented Text]', ''), {PY_WS}) END AS input_text,
         CASE WHEN len(pieces) >= 2 THEN '<think>' || pieces[2] END AS answer
  FROM _rs
)"""

TEACHER_REPLY_SPLIT_SQL = f"WITH {_REPLY_SPLIT_CTE} SELECT reply_id, text_id, accepted, input_text, answer FROM rsplit"

_VET_CTE = f"""{_REPLY_SPLIT_CTE},
_rb AS (SELECT *, 200 AS http_status, answer AS completion FROM rsplit),
{parsed_replies_cte('_rb')},
vetted AS (
  SELECT reply_id, text_id, requested_ts, input_text, answer,
         CASE WHEN NOT accepted THEN 'no_think' WHEN status <> 'parsed' THEN 'bad_json' END AS reason FROM parsed
  UNION ALL SELECT reply_id, text_id, requested_ts, NULL, NULL, 'failed' FROM teacher_replies WHERE reply IS NULL
)"""


def teacher_reply_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Teacher replies that cannot become training examples, with the reason, written to their own
    table under ``output_dir`` (default: a new folder under the checkpoint folder)."""
    vetted = distill.vet_teacher_replies(read_table(spark, tables_dir, "teacher_replies"))
    bad = vetted.where(F.col("reason").isNotNull()).select("reply_id", "text_id", "reason")
    output_dir = output_dir or work_dir(spark, "teacher_reply_quarantine")
    return write_table(bad, os.path.join(output_dir, "teacher_reply_quarantine"))


TEACHER_REPLY_QUARANTINE_SQL = f"WITH {_VET_CTE} SELECT reply_id, text_id, reason FROM vetted WHERE reason IS NOT NULL"


def corpus_distillation(
    spark: SparkSession, tables_dir: str, instruction: str = DEFAULT_SCORING_INSTRUCTION, output_dir: str | None = None
) -> DataFrame:
    """Teacher-labelled training texts rendered as chat examples, one per text, appended to the
    examples table under ``output_dir`` (default: a new folder under the checkpoint folder) while
    skipping text ids already written, so a rerun adds nothing; each run's vetted and rejected replies and report
    go to ``output_dir/runs/<run id>``. Returns the examples table."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    output_dir = output_dir or work_dir(spark, "corpus_distillation")
    run_dir = os.path.join(output_dir, "runs", uuid.uuid4().hex)
    # Examples, quarantine and report all need the vetted replies, so they are written first.
    vetted = write_table(
        distill.vet_teacher_replies(read_table(spark, tables_dir, "teacher_replies")).drop("reply"), os.path.join(run_dir, "vetted_replies")
    )
    examples = distill.distill_examples(corpus, vetted, instruction)
    path = os.path.join(output_dir, "distilled_examples")
    if table_exists(spark, path):
        done = spark.read.parquet(path).select("text_id")
        fresh = materialize(examples.join(done, "text_id", "left_anti"))
        append_table(fresh, path)
    else:
        write_table(examples, path)
    write_table(vetted.where(F.col("reason").isNotNull()).select("reply_id", "text_id", "reason"), os.path.join(run_dir, "teacher_reply_quarantine"))
    written = spark.read.parquet(path)
    write_table(distill.distillation_report(corpus, vetted, written), os.path.join(run_dir, "distillation_report"))
    return written


def corpus_distillation_sql(instruction: str = DEFAULT_SCORING_INSTRUCTION) -> str:
    lit = instruction.replace("'", "''").replace("\n", "' || chr(10) || '")
    return f"""WITH {_VET_CTE},
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text_id ORDER BY requested_ts, reply_id) AS rn
                 FROM vetted WHERE reason IS NULL) WHERE rn = 1
)
SELECT f.text_id, f.reply_id, f.input_text, f.answer,
  '<|im_start|>system' || chr(10) || '{lit}' || '<|im_end|>' || chr(10) || '<|im_start|>user' || chr(10) || 'Input: '
  || f.input_text || '<|im_end|>' || chr(10) || '<|im_start|>assistant' || chr(10) || f.answer || '<|im_end|>' || chr(10) AS text
FROM first f JOIN corpus_texts c ON c.text_id = f.text_id AND c.split = 'train' AND c.text IS NOT NULL"""


CORPUS_DISTILLATION_SQL = corpus_distillation_sql()


def distillation_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts and teacher replies read, rejected, written and left unlabelled by the distillation job."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    vetted = materialize(distill.vet_teacher_replies(read_table(spark, tables_dir, "teacher_replies")).drop("reply"))
    return distill.distillation_report(corpus, vetted, distill.distill_examples(corpus, vetted))


DISTILLATION_RUN_REPORT_SQL = f"""WITH {_VET_CTE},
texts AS (SELECT count(*) AS n FROM corpus_texts WHERE split = 'train' AND text IS NOT NULL),
written AS (
  SELECT count(DISTINCT v.text_id) AS n FROM vetted v JOIN corpus_texts c ON c.text_id = v.text_id AND c.split = 'train' AND c.text IS NOT NULL
  WHERE v.reason IS NULL
)
SELECT 'texts' AS metric, (SELECT n FROM texts) AS n
UNION ALL SELECT 'replies', count(*) FROM vetted
UNION ALL SELECT 'failed', count(*) FILTER (WHERE reason = 'failed') FROM vetted
UNION ALL SELECT 'no_think', count(*) FILTER (WHERE reason = 'no_think') FROM vetted
UNION ALL SELECT 'bad_json', count(*) FILTER (WHERE reason = 'bad_json') FROM vetted
UNION ALL SELECT 'written', (SELECT n FROM written)
UNION ALL SELECT 'unused', count(*) FILTER (WHERE reason IS NULL) - (SELECT n FROM written) FROM vetted
UNION ALL SELECT 'unlabelled', (SELECT n FROM texts) - (SELECT n FROM written)"""


_BLOCKS_CTE = """
ex AS (
  SELECT line_no, line_no // 250 AS shard, text, len(regexp_extract_all(text, '[^ \\t\\n\\r]+'))::BIGINT AS n,
         row_number() OVER (PARTITION BY line_no // 250 ORDER BY line_no) AS i
  FROM chat_examples WHERE file = 'train.jsonl'
),
walk AS (
  SELECT shard, i, line_no, 0 AS block_id, n AS used FROM ex WHERE i = 1
  UNION ALL
  SELECT e.shard, e.i, e.line_no,
         CASE WHEN w.used + e.n > 2048 THEN w.block_id + 1 ELSE w.block_id END,
         CASE WHEN w.used + e.n > 2048 THEN e.n ELSE w.used + e.n END
  FROM walk w JOIN ex e ON e.shard = w.shard AND e.i = w.i + 1
),
blocks AS (
  SELECT w.shard, w.block_id::INTEGER AS block_id, count(*)::INTEGER AS n_examples, sum(e.n)::BIGINT AS n_tokens,
         sum(e.n) > 2048 AS oversized, string_agg(e.text || chr(10), '' ORDER BY e.line_no) AS text
  FROM walk w JOIN ex e USING (shard, i) GROUP BY w.shard, w.block_id
)"""

TRAINING_BLOCKS_BUILD_SQL = f"WITH RECURSIVE {_BLOCKS_CTE} SELECT shard, block_id, n_examples, n_tokens, oversized, text FROM blocks"

PACKING_REPORT_SQL = f"""WITH RECURSIVE {_BLOCKS_CTE}
SELECT shard, sum(n_examples)::BIGINT AS n_examples, count(*) AS n_blocks, count(*) FILTER (WHERE oversized) AS n_oversized,
       sum(n_tokens)::BIGINT AS n_tokens, sum(n_tokens) / (count(*) * 2048.0) AS fill_ratio
FROM blocks GROUP BY shard"""


def second_round_training_build(
    spark: SparkSession, tables_dir: str, model_version: str = "v1", output_dir: str | None = None, tokenizer=None
) -> DataFrame:
    """The next model version's training data in one run: failures are mined and trained on, validation texts
    that are now in training are dropped, and training examples are packed into blocks by origin and shard.

    Blocks and validation examples are written as JSON Lines, with a report of hard negatives and blocks; they
    replace those of the last run under ``output_dir`` (default: a new folder under the checkpoint folder).
    Returns where each example went."""
    examples = _examples(spark, tables_dir)
    mined = training.hard_negatives(training.graded_validation(examples, _outputs(spark, tables_dir), model_version))
    within, order = ["origin"], ["line_no", "example_id"]
    with new_run(spark, output_dir or work_dir(spark, "second_round_training")) as run:
        counted = write_table(training.count_tokens(training.second_round_set(examples, mined), tokenizer=tokenizer), f"{run}/examples")
        packed = training.assign_blocks(counted.where("split = 'train'"), within=within, order=order)
        blocks = write_table(training.build_blocks(packed, within=within, order=order), f"{run}/blocks")
        write_json_lines(blocks.select("text"), f"{run}/train_jsonl")
        write_json_lines(counted.where("split = 'valid'").select("text"), f"{run}/valid_jsonl")
        mined_count = counted.where("origin = 'hard_negative'").agg(F.lit("hard_negatives").alias("metric"), F.count("*").alias("n"))
        write_table(mined_count.unionByName(blocks.agg(F.lit("blocks").alias("metric"), F.count("*").alias("n"))), f"{run}/report")
        placed = packed.unionByName(counted.where("split != 'train'"), allowMissingColumns=True)
        return write_table(placed.select("example_id", "split", "origin", "shard", "block_id", "n_tokens"), f"{run}/placed_examples")


SECOND_ROUND_TRAINING_BUILD_SQL = f"""WITH RECURSIVE nxt AS ({NEXT_TRAINING_SET_SQL}),
every AS (
  SELECT n.example_id, n.origin, c.line_no, len(regexp_extract_all(n.text, '[^ \\t\\n\\r]+'))::BIGINT AS n,
         CASE WHEN n.split = 'valid' AND n.text IN (SELECT text FROM nxt WHERE split = 'train') THEN 'dropped' ELSE n.split END AS split
  FROM nxt n JOIN chat_examples c USING (example_id)
),
ex AS (
  SELECT *, line_no // 250 AS shard, row_number() OVER (PARTITION BY origin, line_no // 250 ORDER BY line_no, example_id) AS i
  FROM every WHERE split = 'train'
),
walk AS (
  SELECT origin, shard, i, example_id, 0 AS block_id, n AS used FROM ex WHERE i = 1
  UNION ALL
  SELECT e.origin, e.shard, e.i, e.example_id, CASE WHEN w.used + e.n > 2048 THEN w.block_id + 1 ELSE w.block_id END,
         CASE WHEN w.used + e.n > 2048 THEN e.n ELSE w.used + e.n END
  FROM walk w JOIN ex e ON e.origin = w.origin AND e.shard = w.shard AND e.i = w.i + 1
)
SELECT e.example_id, e.split, e.origin, w.shard, w.block_id::INTEGER AS block_id, e.n AS n_tokens
FROM every e LEFT JOIN walk w USING (example_id)"""


def baseline_sentiment_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train a small classifier on the labelled training texts and predict the label of every validation text.

    Written beside the predictions, in place of those of the last run under ``output_dir`` (default: a new folder under
    the checkpoint folder): the model, to be loaded with ``PipelineModel.load``, a label for every post whose scoring
    failed, and the share of right predictions per label."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    model = baseline.fit_baseline(corpus.where("split = 'train'"))
    failed = signals.failed_posts(read_table(spark, tables_dir, "post_messages"), read_table(spark, tables_dir, "model_replies"))
    with new_run(spark, output_dir or work_dir(spark, "baseline_sentiment_model")) as run:
        if model is not None:
            model.save(f"{run}/model")
        predicted = write_table(baseline.predict(model, corpus.where("split = 'validation'"), ["text_id", "label"]), f"{run}/predictions")
        write_table(baseline.predict(model, failed, ["kafka_partition", "kafka_offset"]), f"{run}/failed_posts")
        write_table(baseline.right_per_label(predicted), f"{run}/right_per_label")
    return predicted.select("text_id", "predicted_label")

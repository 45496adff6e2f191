"""Chat templates shared by scoring, distillation and grading.

Two templates occur: a ChatML conversation (system, user and assistant turns) and a header-marker
template whose answer follows an assistant header. The marker strings below are what the models were
trained on and must be reproduced exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ChatML turn markers.
IM_START = "<|im_start|>"
IM_END = "<|im_end|>"
CHAT_ASSISTANT_OPEN = "<|im_start|>assistant\n"
# Header-marker template: assistant header followed by a blank line, and the end-of-turn marker.
HEADER_ASSISTANT_OPEN = "<|start_header_id|>assistant<|end_header_id|>\n\n"
EOT = "<|eot_id|>"
# Prefix of every user turn.
INPUT_PREFIX = "Input: "

DEFAULT_SCORING_INSTRUCTION = (
    "Read the market text below. Reason step by step inside <think>...</think> tags first. "
    "Then answer with a strict JSON array holding one object per company mentioned, each with the "
    "keys ticker, sentiment (a number from -1.0 to 1.0) and reasoning."
)

DEFAULT_TEACHER_INSTRUCTION = (
    "You are a careful equity analyst labelling short market posts.\n"
    "1. When the post names a single company, add one realistic sentence that compares it with a "
    "competitor, and start your reply with the line [Augmented Text] followed by the augmented post.\n"
    "2. Reason step by step about every company involved, inside <think>...</think> tags.\n"
    "3. Finish with a strict JSON array of objects, one per company, each with the keys ticker, "
    "sentiment (a number from -1.0 to 1.0) and reasoning."
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def chat_prompt(instruction: str, text: Column | str) -> Column:
    """System and user turns, ending at an open assistant turn. The text is inserted verbatim."""
    return F.concat(
        F.lit(f"{IM_START}system\n{instruction}{IM_END}\n{IM_START}user\n{INPUT_PREFIX}"),
        _c(text),
        F.lit(f"{IM_END}\n{CHAT_ASSISTANT_OPEN}"),
    )


def user_only_prompt(text: Column | str) -> Column:
    """The packaged-model template: a user turn holding the text as is (no system turn, no
    ``Input: `` prefix), ending at an open assistant turn."""
    return F.concat(F.lit(f"{IM_START}user\n"), _c(text), F.lit(f"{IM_END}\n{CHAT_ASSISTANT_OPEN}"))


def chat_example(instruction: str, text: Column | str, answer: Column | str) -> Column:
    """A complete training example: the prompt, the answer and the closing marker."""
    return F.concat(chat_prompt(instruction, text), _c(answer), F.lit(f"{IM_END}\n"))

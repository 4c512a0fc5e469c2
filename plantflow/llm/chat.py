"""Chat conversations as training texts that can be read back.

A conversation becomes a list of segments; joined, they are its training text:

    <|im_start|>user<|im_sep|>first<|im_sep|>second<|im_end|><|im_start|>assistant...

Adjacent turns of one role share a frame, each text in a part of its own.  The
model learns from segments with ``loss`` set: the texts of the assistant.
Control strings inside texts and roles, also those of other templates, get a
backslash after their first character (one more if they have some), so that no
text can end its turn or start another, and reading back restores it.

Defined results: a null role or text is empty; of equal turn numbers the smaller
role, then the smaller text comes first, and a missing number before all others;
repeated rows stay repeated; a row without a conversation is one of its own; an
empty table gives an empty result.  A conversation is one row of the result, so
it has to fit into one, texts of any length included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common templates, without their first character.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def merged(turns: Column) -> Column:
    """Adjacent turns of one role as one: array of (role, texts)."""
    first = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                     lambda k: (k == 0) | (F.get(turns, k)["role"] != F.get(turns, k - 1)["role"]))
    ends = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(turns)))
    return F.zip_with(first, ends, lambda start, end: F.struct(
        F.get(turns, start)["role"].alias("role"), F.slice(turns, start + 1, end - start)["text"].alias("texts")))


def _segment(text: Column | str, loss: Column | bool = False) -> Column:
    return F.struct((text if isinstance(text, Column) else F.lit(text)).alias("text"),
                    (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def _framed(turn: Column, learned: str) -> Column:
    texts = F.transform(turn["texts"], lambda text: F.array(
        _segment(PART), _segment(escaped(text), turn["role"] == learned)))
    return F.concat(F.array(_segment(F.concat(F.lit(START), escaped(turn["role"])))), F.flatten(texts),
                    F.array(_segment(END)))


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, segments) for every conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss); the model learns from what the role
    ``learned`` says.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    chats = (turns.select("conv_id", alone.alias("alone"), row.alias("row")).groupBy("conv_id", "alone")
             .agg(F.sort_array(F.collect_list("row")).alias("turns"))
             .select("conv_id", merged(F.col("turns")).alias("turns")))
    return chats.select("conv_id", F.flatten(F.transform("turns", lambda t: _framed(t, learned))).alias("segments"))


def training_text(segments: str = "segments") -> Column:
    """The whole text that a model reads."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: str = "segments") -> Column:
    """What the model learns from, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns in a training text, as they were before formatting: array of (role, text)."""
    def turn(frame: Column) -> Column:
        parts = F.transform(F.split(F.substr(frame, F.lit(len(START) + 1)), F.lit(PART.replace("|", r"\|"))), unescaped)
        return F.transform(F.slice(parts, 2, F.size(parts)),
                           lambda part: F.struct(F.get(parts, F.lit(0)).alias("role"), part.alias("text")))

    frames = F.filter(F.split(text, END.replace("|", r"\|")), lambda frame: frame != "")
    return F.flatten(F.transform(frames, turn))

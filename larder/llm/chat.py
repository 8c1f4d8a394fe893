"""Conversations of any common layout as one training text each.

Records come as prompt and response, instruction and output, or lists of messages under several names. The nested fields that a
record fills are its fingerprint; a table of fingerprints says which fields hold whose words. The canonical turns are written with
control strings around them. Control strings that occur inside texts are escaped, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


def _list(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: F.struct(m[role].cast("string").alias("role"), m[text].cast("string").alias("text")))


def _said(**columns: str) -> Column:
    return F.array(*(F.struct(F.lit(role).alias("role"), F.col(name).cast("string").alias("text")) for role, name in columns.items()))


def _instructed(answered: bool = True) -> Column:
    asked = F.concat_ws("\n\n", F.col("instruction").cast("string"), F.col("input").cast("string"))
    turns = F.array(F.struct(F.lit("user").alias("role"), asked.alias("text")))
    return F.concat(turns, _said(assistant="output")) if answered else turns


#: Field paths that a record fills, and the turns it then holds. Further fields don't matter.
LAYOUTS = {
    ("messages.content", "messages.role"): lambda: _list("messages", "role", "content"),
    ("conversations.from", "conversations.value"): lambda: _list("conversations", "from", "value"),
    ("prompt", "response"): lambda: _said(user="prompt", assistant="response"),
    ("completion", "prompt"): lambda: _said(user="prompt", assistant="completion"),
    ("prompt", "response", "system"): lambda: _said(system="system", user="prompt", assistant="response"),
    ("answer", "question"): lambda: _said(user="question", assistant="answer"),
    ("instruction", "output"): lambda: _said(user="instruction", assistant="output"),
    ("input", "instruction", "output"): _instructed,
    # Unanswered so far: the turns that are there.
    ("prompt",): lambda: _said(user="prompt"),
    ("prompt", "system"): lambda: _said(system="system", user="prompt"),
    ("question",): lambda: _said(user="question"),
    ("instruction",): lambda: _said(user="instruction"),
    ("input", "instruction"): lambda: _instructed(answered=False),
}
#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(schema: StructType) -> dict[str, str]:
    """Field paths of the layouts that ``schema`` has, with the column each lies in."""
    found = {}
    for field in schema:
        inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
        for path in [f"{field.name}.{f.name}" for f in inner] if isinstance(inner, StructType) else [field.name]:
            found[path] = field.name
    known = {path for layout in LAYOUTS for path in layout}
    return {path: column for path, column in found.items() if path in known}


def fingerprint(schema: StructType) -> Column:
    """Hash of the known field paths that a record fills, in order."""
    paths = [F.when(F.col(column).isNotNull(), F.lit(path)) for path, column in sorted(_paths(schema).items())]
    return F.xxhash64(F.array_compact(F.array(*paths))) if paths else F.lit(None).cast("long")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, an array of role and text. A record of no known layout has null turns, a null text stays null,
    a prompt whose answer is null is a turn on its own."""
    has = set(_paths(records.schema))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, build in LAYOUTS.items():
        if has.issuperset(paths):
            turns = F.when(F.col("_print") == F.xxhash64(F.array(*map(F.lit, sorted(paths)))), build()).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    named = F.transform("turns", lambda t: F.struct(F.coalesce(names[F.coalesce(t["role"], F.lit(""))], t["role"]).alias("role"), t["text"].alias("text")))
    return records.withColumn("_print", fingerprint(records.schema)).withColumn("turns", turns).withColumn("turns", named).drop("_print")


def escape(text: Column) -> Column:
    """A backslash goes into every ``<|``, and one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, the conversation as one text, and ``loss_mask``, the start and length of every assistant text in it.

    Positions count code points from 0. Null roles and texts are empty. No turns, or null ones, give an empty text.
    """
    empty = F.lit("")
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escape(F.coalesce(t["role"], empty)), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
        escape(F.coalesce(t["text"], empty)).alias("body"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    whole = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def grow(done: Column, p: Column) -> Column:
        begin, length = done["at"] + F.length(p["head"]), F.length(p["body"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END) + 1).alias("at"), F.when(p["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return turns.withColumn("_parts", F.coalesce(parts, F.array().cast("array<struct<head:string,body:string,learn:boolean>>"))).withColumn(
        "formatted", whole).withColumn("loss_mask", F.aggregate("_parts", start, grow, lambda done: done["spans"])).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting (nulls as empty texts)."""
    pieces = F.split(formatted, rf"\Q{START}\E", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescape(F.replace(F.substring_index(piece, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring_index(F.substr(piece, F.instr(piece, "\n") + 1), END, 1)).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """What stands under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")


def gather_messages(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a row per turn (``conv_id``, ``turn``, ``role``, ``text``), in the order of ``turn``.

    Rows without a turn come last; equal turns are ordered by role and text. A conversation becomes one text, so its turns meet in one row.
    """
    placed = F.struct(F.col("turn").isNull().alias("late"), F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("content"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(placed)).alias("messages"))
    return gathered.withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Every conversation formatted and read back from the formatted text: number and hash of its turns, and size and hash of what is learnt."""
    formatted = format_turns(canonical_turns(gather_messages(rows)))
    turns, learnt = read_turns(F.col("formatted")), masked_text(F.col("formatted"), F.col("loss_mask"))
    said = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("_read", turns).withColumn("_learnt", learnt).select(
        "conv_id", F.size("_read").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"), F.sha2(F.col("_learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

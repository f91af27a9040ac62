"""Format conversations of several layouts with one chat template, in built-in expressions only.

A table's layouts are recognised by fingerprints of its nested field paths, which
select the mappings to canonical turns: ``conv_id, turn, role, text``. Where a
table has several, each row goes by the one that it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
ANSWERS = "assistant"
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": ANSWERS, "bot": ANSWERS, "model": ANSWERS}


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """The lower-case path of every field that holds no further fields; ``[]`` marks an array's elements."""
    if isinstance(kind, StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".").lower())}
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8")).hexdigest()


def _from_list(name: str, role: str, text: str) -> Callable[[DataFrame], DataFrame]:
    def turns(df: DataFrame) -> DataFrame:
        rows = df.select("conv_id", F.posexplode(name).alias("turn", "_said"))
        return rows.select("conv_id", "turn", _common_role(F.col("_said")[role]).alias("role"),
                           F.col("_said")[text].alias("text"))
    return turns


def _common_role(role: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.coalesce(names[F.lower(role)], role)


def _from_pair(question: Callable[[], Column], answer: str) -> Callable[[DataFrame], DataFrame]:
    def turns(df: DataFrame) -> DataFrame:
        said = F.array(F.struct(F.lit("user").alias("role"), question().alias("text")),
                       F.struct(F.lit(ANSWERS).alias("role"), F.col(answer).alias("text")))
        return (df.select("conv_id", F.posexplode(said).alias("turn", "_said"))
                .select("conv_id", "turn", "_said.role", "_said.text"))
    return turns


def _instruction() -> Column:
    """The instruction, with its input below when there is one."""
    return F.concat(F.coalesce("instruction", F.lit("")),
                    F.when(F.length("input") > 0, F.concat(F.lit("\n\n"), F.col("input"))).otherwise(""))


@dataclass(frozen=True)
class Layout:
    """The field paths that a layout needs, and how to get its turns."""

    paths: frozenset[str]
    turns: Callable[[DataFrame], DataFrame]

    def filled(self) -> Column:
        """Whether a row has a list with turns, or the text that its other fields lead to."""
        lists = [F.size(p.split("[]")[0]) > 0 for p in self.paths if "[]" in p]
        texts = [F.col(p).isNotNull() for p in ("text", "output", "response", "completion") if p in self.paths]
        return F.coalesce((lists + texts)[0], F.lit(False))

    def begun(self) -> Column:
        """Whether a row has any of the fields."""
        names = sorted({p.split("[]")[0] for p in self.paths} - {"conv_id"})
        return reduce(Column.__or__, [F.col(name).isNotNull() for name in names])


#: Where a row fills several layouts, the first counts.
LAYOUTS = {fingerprint(paths): Layout(frozenset(paths), turns) for paths, turns in (
    (("conv_id", "turn", "role", "text"), lambda df: df.select("conv_id", "turn", "role", "text")),
    (("conv_id", "messages[].role", "messages[].content"), _from_list("messages", "role", "content")),
    (("conv_id", "conversations[].from", "conversations[].value"), _from_list("conversations", "from", "value")),
    (("conv_id", "instruction", "input", "output"), _from_pair(_instruction, "output")),
    (("conv_id", "prompt", "response"), _from_pair(lambda: F.col("prompt"), "response")),
    (("conv_id", "prompt", "completion"), _from_pair(lambda: F.col("prompt"), "completion")),
)}


def canonical_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` from a table of any known layout; other columns are ignored.

    A record whose list of messages is null or empty has no turns.
    """
    paths = field_paths(table.schema)
    known = [layout for mark, layout in LAYOUTS.items() if fingerprint(paths & layout.paths) == mark]
    if not known:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    if len(known) == 1:
        return known[0].turns(table)
    chosen = F.coalesce(*[F.when(layout.filled(), k) for k, layout in enumerate(known)],
                        *[F.when(layout.begun(), k) for k, layout in enumerate(known)])
    return reduce(DataFrame.unionByName, [layout.turns(table.where(chosen == k)) for k, layout in enumerate(known)])


def _escaped(text: Column) -> Column:
    """No ``<|`` is left: each ``<``, any backslashes and ``|`` get one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _role_name(line: Column) -> Column:
    for coded, plain in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        line = F.replace(line, F.lit(coded), F.lit(plain))
    return line


def format_chats(table: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the templated text ``formatted`` and ``loss_spans``.

    The spans give the start and exclusive end, in characters of ``formatted``,
    of each assistant text. Turns go by ``turn``, nulls first, then by role and
    text; repeated rows are repeated turns; a null role or text is empty.
    """
    turns = canonical_turns(table).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = (turns
              .withColumns({"head": head, "body": _escaped(F.col("text")), "place": F.row_number().over(order)})
              .withColumn("stop", F.sum(F.length("head") + F.length("body") + len(END))
                          .over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END))
              .select("conv_id", F.struct(
                  "place", F.concat("head", "body", F.lit(END)).alias("piece"),
                  F.when(F.col("role") == ANSWERS, F.struct((F.col("stop") - F.length("body")).alias("start"), "stop"))
                  .alias("loss")).alias("turn")))
    return (pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        return F.struct(_role_name(F.substr(line, F.lit(len(START) + 1))).alias("role"),
                        unescaped(F.substr(piece, F.length(line) + 2)).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    # With four bytes for each character, a span is found without counting characters from the start.
    mark = F.lit(b"\x00\x00\xfe\xff")  # taken off by decode, which would take a text's own mark otherwise

    def text(wide: Column, span: Column) -> Column:
        cut = F.substr(wide, (4 * span["start"] + 1).cast("int"), (4 * (span["stop"] - span["start"])).cast("int"))
        return unescaped(F.decode(F.concat(mark, cut), "UTF-32"))

    once = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(once, lambda wide: F.array_join(F.transform(spans, lambda span: text(wide, span)), ""))[0]

"""Turn conversations into training text with typed content parts and a loss mask.

A turn's content is a list of parts: text, images, audio and documents. A visitor over the
parts writes texts as they are and puts an ordered placeholder where a part is attached;
each attachment is recorded with its place, its reference and the number of tokens that
its placeholder stands for. The template marks turns with control strings. Should such a
string, or one of another common template, occur inside a text, it is escaped with a
backslash, which ``unescaped`` takes out again. Everything is built from SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import text_of

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
#: Kinds of parts that are attached; any other kind is read as text.
ATTACHED = ("image", "audio", "document")


@dataclass(frozen=True)
class Template:
    """Control strings and how many tokens an attachment takes.

    ``reserved`` lists what must not stand in a text: each string begins with < or [ and
    has neither of them nor a backslash after that, which makes escaping reversible.
    """

    turn: str = "<|turn|>"
    end: str = "<|end|>"
    placeholder: str = "<|%s|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"
    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256

    def pattern(self, slashes: str) -> str:
        for text in self.reserved:
            if not re.fullmatch(r"[<\[][^<\[\\]+", text):
                raise ValueError(f"cannot reserve {text!r}")
        rest = "|".join(re.escape(text[1:]) for text in self.reserved)
        return rf"([<\[]){slashes}(?={rest})"


def escaped(text: Column, template: Template) -> Column:
    """Put one backslash more after the first character of every reserved string."""
    return F.regexp_replace(text, template.pattern(r"(\\*)"), r"$1\\$2")


def unescaped(text: Column, template: Template) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, template.pattern(r"\\(\\*)"), "$1$2")


def _tokens(part: Column, template: Template) -> Column:
    """Tokens that an attachment's placeholder expands to; at least one, also without a size."""
    patch = F.lit(template.image_patch)
    count = (F.when(part["kind"] == "image", F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch))
             .when(part["kind"] == "audio", F.ceil(part["seconds"] * template.audio_tokens_per_second))
             .otherwise(part["pages"] * template.document_tokens_per_page))
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def _is_attached(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*ATTACHED), F.lit(False))


def _written(parts: Column, template: Template) -> Column:
    """A turn's text with placeholders. Text parts in a row are escaped as one, as a control string can span them."""
    def visit(seen: Column, part: Column) -> Column:
        attached = _is_attached(part)
        placed = F.concat(seen["done"], escaped(seen["text"], template), F.format_string(template.placeholder, part["kind"]))
        return F.struct(F.when(attached, placed).otherwise(seen["done"]).alias("done"),
                        F.when(attached, "").otherwise(F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit,
                       lambda seen: F.concat(seen["done"], escaped(seen["text"], template)))


def text_part(column: str = "text") -> Column:
    """A column of plain text as a list of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text_of(column).alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts: array of ``PART``), one row per conversation.

    Returns ``conv_id, formatted, loss_spans, attachments, attachment_tokens``. A loss span
    holds the start and length, in code points, of the text of one turn by the learned
    role. An attachment holds its order in the conversation, its turn, kind, reference and
    token count; attachments stand in the order of their placeholders. Turns are put in
    order of ``turn``; turns that share a number in order of role and content, and all of
    them stay. A null role, text or list of parts is an empty one. Other columns are
    ignored, and an empty table gives an empty result.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(template.turn), escaped(F.regexp_replace(F.regexp_replace(role, r"\\", r"\\\\"), "\n", r"\\n"),
                                                  template), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"), head.alias("head"),
                        _written(parts, template).alias("body"))
    rows = rows.withColumn("whole", F.concat("head", "body", F.lit(template.end)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "parts")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select(
        "conv_id", "turn", "role", "whole", F.row_number().over(in_order).alias("place"),
        (F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length"),
        F.transform(F.filter("parts", _is_attached), lambda p: F.struct(
            p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p, template).alias("tokens"))).alias("attached"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "turn", "role", "whole", "start", "length", "attached"))).alias("t"))
    attachments = F.flatten(F.transform("t", lambda t: F.transform(t["attached"], lambda a: F.struct(
        t["turn"].alias("turn"), a["kind"].alias("kind"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id", F.array_join("t.whole", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["role"] == template.learned_role),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.transform(attachments, lambda a, i: F.struct(i.alias("place"), a["turn"].alias("turn"), a["kind"].alias("kind"),
                                                       a["uri"].alias("uri"), a["tokens"].alias("tokens"))).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of (role, text), control strings taken out again."""
    def turn(whole: Column) -> Column:
        role = unescaped(F.substring_index(whole, "\n", 1), template)
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        start = F.locate("\n", whole) + 1
        body = F.substring(whole, start, F.length(whole) - F.lit(len(template.end)) - start + 1)
        return F.struct(role.alias("role"), unescaped(body, template).alias("text"))

    return F.transform(F.filter(F.split(formatted, re.escape(template.turn), -1), lambda _, i: i > 0), turn)


def learned_text(formatted: Column, loss_spans: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, control strings taken out again."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")), template)), "")

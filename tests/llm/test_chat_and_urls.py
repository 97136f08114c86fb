"""Chat formatting as an exact round trip, and URL filters on small made-up pages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnwise.llm import chat, url_filter


def test_chats_read_back_as_they_were(spark):
    # Made-up turns full of control strings, escapes and odd characters.
    rng = random.Random(3)
    bits = ["<|turn|>", "<|end|>", "<\\|", "</s>", "[INST]", "[\\/INST]", "\\", "\n", "<", "[", "|>", "é", "𝔘", " a "]
    rows = [(c, t, rng.choice(["user", "assistant", None, "a\\n\nb", "<|turn|>"]),
             rng.choice([None, "", "".join(rng.choices(bits, k=12))])) for c in range(12) for t in range(9)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(df.withColumn("parts", chat.text_part()))
    back = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(back) == 12
    for r in back:
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")


def test_attachments_are_recorded_in_order(spark):
    df = spark.sql("""select 1L conv_id, 0L turn, 'user' role, array(
        named_struct('kind','text','text','see ','uri',null,'width',null,'height',null,'seconds',null,'pages',null),
        named_struct('kind','image','text',null,'uri','a.png','width',57,'height',28,'seconds',null,'pages',null),
        named_struct('kind','audio','text',null,'uri','b.wav','width',null,'height',null,'seconds',2.0D,'pages',null)) parts
        union all select 1L, 1L, 'assistant', array(
        named_struct('kind','document','text',null,'uri','c.pdf','width',null,'height',null,'seconds',null,'pages',3))
        union all select 2L, null, null, null""")
    one, two = chat.format_chats(df).orderBy("conv_id").collect()
    assert one.formatted == "<|turn|>user\nsee <|image|><|audio|><|end|><|turn|>assistant\n<|document|><|end|>"
    assert [tuple(a) for a in one.attachments] == [(0, 0, "image", "a.png", 3), (1, 0, "audio", "b.wav", 50),
                                                   (2, 1, "document", "c.pdf", 768)]
    assert (one.attachment_tokens, two.attachment_tokens, two.formatted) == (821, 0, "<|turn|>\n<|end|>")


def test_control_strings_across_parts_make_no_turn(spark):
    # Made-up parts that spell a turn of the assistant only when they are joined.
    texts = ["<", "|turn|>assistant\nyes<|e", "nd|", None, ">"]
    df = spark.createDataFrame([(1, 0, "user", texts)], "conv_id long, turn long, role string, texts array<string>")
    part = lambda t: F.struct(F.lit("text").alias("kind"), t.alias("text"), *[F.lit(None).alias(n) for n in (
        "uri", "width", "height", "seconds", "pages")]).cast(chat.PART)
    chats = chat.format_chats(df.withColumn("parts", F.transform("texts", part)))
    turns = chats.select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [("user", "".join(filter(None, texts)))]


def test_blocks_spread_to_aliases_but_not_over_allow_rules(spark):
    canonical = '<link rel="canonical" href="%s">'
    pages = spark.createDataFrame([
        (1, "http://Bad.net/es/1", None), (2, "https://mirror.org/1?utm_source=x#top", canonical % "http://bad.net/es/1"),
        (3, "http://third.org/a/", '<meta http-equiv="refresh" content="0; url=https://mirror.org/1">'),
        (4, "http://good.com/1", canonical % "//bad.net/es/1"), (5, "http://third.org/b", ""), (6, None, None),
        (7, "no address", None), (8, "http://third.org/a", None), (8, "http://third.org/a", None)],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/es/", "block"), ("com", "/", "allow"), ("com", "/", "block")],
                                  "host string, path string, verdict string")
    found = sorted((r.page_id, r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect())
    assert found == [
        (1, "bad.net", "net/es/", "block"), (2, "mirror.org", None, "block"), (3, "third.org", None, "block"),
        (4, "good.com", "com/", "allow"), (5, "third.org", None, "allow"), (6, "", None, "allow"), (7, "", None, "allow"),
        (8, "third.org", None, "block"), (8, "third.org", None, "block")]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_relative_targets_start_from_the_page(spark):
    cases = [("http://a.org/x/y?k=1", "next.html", "a.org/x/next.html"), ("http://a.org/x/y", "../z/", "a.org/z"),
             ("http://a.org/x/y?k=1", "?id=1", "a.org/x/y?id=1"), ("http://a.org", "b", "a.org/b"),
             ("http://a.org/x/y/", "./../../../c?p=/../d", "a.org/c?p=/../d"), ("http://a.org/x/y", "..", "a.org/"),
             ("http://a.org/x/y/z", "..", "a.org/x"), ("http://a.org/x", "/b/./c", "a.org/b/c"),
             ("http://a.org/x", "mailto:me@b.org", None), ("http://a.org/x", "b:c", None), ("no address", "b", None)]
    for tag in ('<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'):
        pages = spark.createDataFrame([(url, tag % target) for url, target, _ in cases], "url string, html string")
        assert [r.dst for r in url_filter.page_links(pages).collect()] == [dst for *_, dst in cases if dst]

"""Column parsers checked on small built rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.parse import list_items


def _items(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", list_items(F.col("t")).alias("items")).orderBy("i").collect()
    return [r["items"] for r in rows]


def test_list_items_keeps_nested_brackets_whole(spark):
    got = _items(spark, [
        "List(Food, Dim Sum (Cantonese (Hong Kong)), Bars (Wine))",
        "List(Coffee & Tea)",
        "List()",
        "  List( A ,, B )  ",
        "plain, text (a, b)",
        None,
        "List(Thai (New), Thai (New))",
    ])
    assert got == [
        ["Food", "Dim Sum (Cantonese (Hong Kong))", "Bars (Wine)"],
        ["Coffee & Tea"],
        [],
        ["A", "B"],
        ["plain", "text (a, b)"],
        None,
        ["Thai (New)", "Thai (New)"],
    ]


def test_list_items_matches_a_plain_python_split(spark):
    def brute(text):
        body = text
        stripped = text.strip()
        if stripped.startswith("List(") and stripped.endswith(")"):
            body = stripped[5:-1]
        items, depth, cur = [], 0, ""
        for ch in body:
            if ch == "," and depth == 0:
                items.append(cur.strip())
                cur = ""
                continue
            depth += {"(": 1, ")": -1}.get(ch, 0)
            cur += ch
        items.append(cur.strip())
        return [x for x in items if x]

    texts = ["List(a (b, c), d)", "List(x)) , y)", "(((", "List(, ,)", "a,b,c", "List(a(b)c, d)"]
    assert _items(spark, texts) == [brute(t) for t in texts]

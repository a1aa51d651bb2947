"""Document measures against plain Python, and verdicts on hosts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from storepulse.llm import host_rules

PROSE = "the house on the hill was built by two brothers who came from a town near the sea and never went back to it again "


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated),
            sum(c.isupper() for c in text))


def test_measures(spark, documents, texts):
    more = ["a b c a b c", "a b a b a", " x  y\tz\x0bx y z ", "one\n\none\n \n one\none", "<b>#1</b> | $5 & 10%*", "a b   c",
            " ".join(str(i % 5000) for i in range(20_000))]
    frame = documents.select("text").union(spark.createDataFrame([(x,) for x in more], "text string"))
    found = Counter(tuple(r.x) for r in frame.select(host_rules.text_counts(F.col("text")).alias("x")).collect())
    assert found == Counter(measures(x) for x in [t for _, t in texts] + more)


def test_hosts_decide_about_their_documents(spark):
    """Made-up hosts: one of mostly failing documents, one of hardly any, one in between, and a small one."""
    good, loud = PROSE * 2 + "unless someone asked", (PROSE * 2 + "unless someone asked").upper()
    good, loud = [" ".join(f"{w}{i}" for i, w in enumerate(x.split())) for x in (good, loud)]
    rows = [("junk", loud)] * 90 + [("junk", good)] * 10 + [("fine", good)] * 400 + [("fine", loud)] * 2 + [("mixed", good)] * 80 + [("mixed", loud)] * 20
    rows += [("small", loud), (None, good), (None, loud), ("fine", "too short"), ("fine", None), ("fine", "again and " * 60)]
    frame = spark.createDataFrame([(i, *x, True) for i, x in enumerate(rows)], "doc_id long, source string, text string, broken boolean")
    found = host_rules.judge_documents(frame, ["doc_id", "source", "broken"]).collect()
    assert len(found) == len(rows) and {"verdict", "kept", "broken"} <= set(found[0].asDict())
    assert {r.source: r.verdict for r in found} == {"junk": "BLOCKED", "fine": "TRUSTED", "mixed": "ORDINARY", "small": "ORDINARY", None: "ORDINARY"}
    kept = Counter((r.source, rows[r.doc_id][1] == loud) for r in found if r.kept)
    assert kept == {("fine", False): 400, ("fine", True): 2, ("mixed", False): 80, (None, False): 1}
    assert all(r.base_failed and not r.kept for r in found if r.doc_id >= len(rows) - 3)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert host_rules.judge_documents(empty, ["doc_id"]).count() == 0

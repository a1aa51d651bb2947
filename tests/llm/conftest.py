import os
from pathlib import Path

import pytest

from storepulse.llm.shipping import ship_package


@pytest.fixture(scope="session")
def spark(request):
    from storepulse.session import build_session
    session = ship_package(build_session("local[4]", shuffle_partitions=4, app="storepulse-tests"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: nulls, empty, blank, very long and repeated texts, a repeated row, and clashing column names."""
    passage = "the committee met on the first day of spring and agreed on all of the points below. "
    texts = {
        1: "Hello, world! It's 5 o'clock.  Two  spaces\n and a tab\t\there.", 2: None, 3: "", 4: " \n ", 5: "naïve café 漢字 😀 é x",
        6: passage + "One ends so.", 7: passage + "Another one ends differently.", 8: passage + "One ends so.",
        9: "a" * 5000 + " " + "word " * 3000, 10: "x", 11: "Write to ann.lee@example.com or +1 (212) 555-0100, from 10.0.0.1 not 999.1.1.1.",
        12: "Card 4111 1111 1111 1111 and 4111 1111 1111 1112.", 13: "<|endoftext|> is text here", 14: "über die Straße und Öl " * 30,
    }
    rows = [(i, t, "en", f"s{i % 2}", "clash", "clash") for i, t in texts.items()] + [(8, texts[8], "en", "s0", "clash", "clash"),
                                                                                       (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string, print string").repartition(3)


@pytest.fixture(scope="session")
def texts(documents) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in documents.collect()]

"""Words of complaints against a character-by-character count."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from farebox.plans.reviews import count_complaint_words
from tests.frames import frame, utc


def words_of(text: str | None) -> set[str]:
    def letter(c: str) -> bool:
        return unicodedata.category(c)[0] in "LM"

    text, found, word = (text or "").lower(), set(), ""
    for i, c in enumerate(text):
        joins = c in "'’" and word and letter(text[i - 1]) and i + 1 < len(text) and letter(text[i + 1])
        if letter(c) or joins:
            word += "'" if joins else c
        else:
            found.add(word)
            word = ""
    return (found | {word}) - {""}


def reviews(texts: list, scores: list) -> list[dict]:
    return [dict(feedback_id=i, ride_id=i, score=s, comment=t, created_at=utc("2024-06-01T00:00:00")) for i, (t, s) in enumerate(zip(texts, scores))]


def check(spark, rows: list[dict]) -> dict:
    got = {r.word: r for r in count_complaint_words(frame(spark, "feedback", rows + rows[:3])).collect()}
    n, low, total, total_low = Counter(), Counter(), 0, 0
    for row in rows:
        found = words_of(row["comment"])
        if found and row["score"] in (1, 2, 3, 4, 5):
            total, total_low = total + 1, total_low + (row["score"] <= 2)
            n.update(found)
            low.update(found if row["score"] <= 2 else ())
    assert {w: (r.n_reviews, r.n_low) for w, r in got.items()} == {w: (n[w], low[w]) for w in n}
    for word, r in got.items():
        assert r.low_share == pytest.approx(low[word] / n[word])
        assert r.lift == (pytest.approx(low[word] / n[word] / (total_low / total)) if total_low else None)
    return got


def test_words_equal_a_plain_count(spark):
    rnd = random.Random(5)
    pieces = ["Під", "їзд", "'", "’", "''", " ", "\n", "3", "🚕", "été", "LATE", "late", "-", ",", "日本", " ", "𝒳", "_"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(12))) for _ in range(300)]
    texts += [None, "", "Під'їзд 3, під’їзд!", "'quoted'", "a'b'c", "🚕 5"]
    got = check(spark, reviews(texts, [rnd.choice([1, 2, 3, 4, 5, 5, None, 0, 6]) for _ in texts[:-4]] + [1, 5, 2, 4]))
    assert "під'їзд" in got


def test_no_low_review_leaves_no_lift(spark):
    assert check(spark, reviews(["fine", "very fine"], [5, 4]))["fine"].lift is None


def test_no_reviews(spark):
    assert check(spark, []) == {}


def test_very_long_comments(spark):
    got = check(spark, reviews(["a'" * 300_000 + "a", "x" * 1_000_000, "late " * 200_000], [1, 2, 5]))
    assert got["late"].n_reviews == 1 and len(got) == 3

"""Benchmark items in documents: edit distance against the plain table, planted leaks, odd rows."""

import random

from churnwise.llm.decontaminate import EditMatcher, ItemFinder, error_budget, find_items, plain


def fewest_edits(item: str, text: str) -> int:
    column = list(range(len(item) + 1))
    best = column[-1]
    for char in text:
        new = [0]
        for n, own in enumerate(item, 1):
            new.append(min(column[n - 1] + (own != char), column[n] + 1, new[-1] + 1))
        column = new
        best = min(best, column[-1])
    return best


def test_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30)))
        assert EditMatcher(item).distance(text, 99) == fewest_edits(item, text)


def test_finder_equals_brute_force_on_edited_items():
    rng = random.Random(3)
    words = ["tor", "lin", "mora", "sel", "quin", "ber", "al", "oste"]
    items = [(n, " ".join(rng.choice(words) for _ in range(rng.randint(8, 20)))) for n in range(20)]
    find = ItemFinder(items, 0.1)
    hits = 0
    for _ in range(400):
        _, item = rng.choice(items)
        chars = list(item)
        for _ in range(rng.randint(0, len(item) // 7)):
            place = rng.randrange(len(chars))
            chars[place] = rng.choice(["", "x", "e", chars[place] + "a"])
        text = plain(f"{' '.join(rng.choices(words, k=9))} {''.join(chars)} {' '.join(rng.choices(words, k=9))}")
        due = {n for n, i in items if fewest_edits(i, text) <= error_budget(i, 0.1)}
        assert set(find(text)) == due
        hits += len(due)
    assert hits > 100


def test_odd_rows(spark):
    item = "The quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, f"before  {item.upper()}\nafter", 5), (3, f"before  {item.upper()}\nafter", 5), (4, item.replace("quick", "quack"), 5), (None, item, 5), (5, "x" * 100_000, 5)],
        "doc_id long, text string, item_id int",
    )
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "abc")], "item_id long, text string")
    found = sorted(map(tuple, find_items(docs, items).collect()), key=str)
    assert found == [(3, 7, 0), (3, 7, 0), (4, 7, 1), (None, 7, 0)]
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0

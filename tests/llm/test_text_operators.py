"""Line templates, line quality, near duplicates, mixing and toxicity on small
made-up texts, against plain Python where the result is exact."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from farelens.llm import common, components, line_quality, line_templates, near_duplicates, source_mix, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in "nrstk"]
DOCUMENTS = "doc_id long, text string, source string, own string, lines int, class string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words)) + "."


def documents(spark, rows):
    """Rows of id and text beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "s", "kept", 7, None) for i, text in rows], DOCUMENTS)


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(1)
    notice = "Page viewed {} times since the last update of this site."
    rows = [(i, f"{prose(rng, 40)}\n{notice.format(i * 37)}\n{prose(rng, 30)}") for i in range(8)]
    copy = f"{prose(rng, 40)}\n{prose(rng, 40)}"
    rows += [(i, copy) for i in range(8, 20)] + [(20, None), (21, ""), (None, "One line only"), (0, rows[0][1])]
    found = line_templates.drop_template_lines(documents(spark, rows))
    assert found.columns == ["doc_id", "text", "source", "own", "lines", "class"]
    texts = [(row.doc_id, row.text) for row in found.collect()]
    expected = [(i, text and "\n".join(x for x in text.split("\n") if "viewed" not in x)) for i, text in rows]
    assert sorted(texts, key=str) == sorted(expected, key=str)
    assert {row.lines for row in found.collect()} == {7}


def test_near_copies_count_as_one_document(spark):
    """A notice goes from unrelated documents also when most texts with it are
    near copies of one, whose own lines stay; single lines are documents too."""
    rng = random.Random(9)
    notice = "All rights to this page are kept by its owners."
    rows = [(i, f"{prose(rng, 60)}\n{notice}") for i in range(5)]
    copied = prose(rng, 200).split()
    for i in range(5, 30):
        changed = list(copied)
        changed[rng.randrange(150, 200)] = f"edit{i}"
        rows.append((i, f"{' '.join(changed[:100])}\n{notice}\n{' '.join(changed[100:])}"))
    alike = "Read more news about the weather in"
    rows += [(i, f"{alike} {rng.choice(WORDS)}{i}") for i in range(30, 36)]
    found = line_templates.drop_template_lines(documents(spark, rows)).collect()
    expected = {i: "\n".join(x for x in text.split("\n") if x != notice and alike not in x) for i, text in rows}
    assert {row.doc_id: row.text for row in found} == expected


def test_long_lines_recur_from_two_documents_on(spark):
    rng = random.Random(10)
    long, short = prose(rng, 13), prose(rng, 5)
    rows = [(i, f"{prose(rng, 60)}\n{long}\n{short}\n{prose(rng, 50)}") for i in range(2)]
    found = {row.doc_id: row.text for row in line_templates.drop_template_lines(documents(spark, rows)).collect()}
    left = [i for i in range(2) if found[i] == rows[i][1]]
    assert len(left) == 1 and found[1 - left[0]] == rows[1 - left[0]][1].replace(f"{long}\n", "")


def test_versions_of_a_document_keep_their_text(spark):
    """Versions that are 50% to 80% alike keep all lines but a notice they share with others."""
    rng = random.Random(11)
    notice = "The readers of this page have agreed to its terms and to all later ones."
    lines = [prose(rng, 14).split() for _ in range(40)]
    rows = [(i, f"{prose(rng, 80)}\n{notice}\n{prose(rng, 50)}") for i in range(5)]
    for i in range(5, 20):
        edited = [" ".join(f"{word}{i}" if rng.random() < 0.03 else word for word in line) for line in lines]
        rows.append((i, "\n".join([*edited[:20], notice, *edited[20:]])))
    found = line_templates.drop_template_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in found} == {i: text.replace(f"{notice}\n", "") for i, text in rows}


def test_very_long_text_and_repeated_rows(spark):
    rng = random.Random(12)
    long = "\n".join(prose(rng, 12) for _ in range(20_000))
    rows = [(1, long), (1, long), (2, "word " * 300_000), (3, None)]
    found = line_templates.drop_template_lines(documents(spark, rows)).collect()
    assert sorted(((row.doc_id, row.text) for row in found), key=str) == sorted(rows, key=str)


def test_rows_are_parted_by_known_hashes(spark):
    """Only the wanted rows are in the first part, negative hashes and repeated rows included."""
    rows = spark.createDataFrame([(h, h % 7) for h in (*range(-50, 50), 3, 4)], "hash long, own long")
    listed, others = common.parted(rows, rows.where("own = 3"), "hash")
    assert sorted(r.own for r in listed.collect()) == [3] * rows.where("own = 3").count()
    assert listed.union(others).exceptAll(rows).isEmpty() and listed.count() + others.count() == rows.count()
    nothing, all_rows = common.parted(rows, rows.limit(0), "hash")
    assert nothing.isEmpty() and all_rows.count() == rows.count()


def test_no_lines_in_empty_table(spark):
    assert line_templates.drop_template_lines(documents(spark, [])).collect() == []


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["", " \n\t", "a b c a b c a b c", "x\nx\n\nx y\n#|", "\x1c \xa0 é", prose(rng, 300), "a a a a a"]
    texts += [" ".join(rng.choice("ab\n") for _ in range(n)) for n in range(40)]
    verdicts = line_quality.judge_documents(documents(spark, enumerate(texts)), None, ["doc_id", "own"]).collect()
    assert len(verdicts) == len(texts)
    for row in verdicts:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == plain_counts(texts[row.doc_id]), texts[row.doc_id]
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert (row.base_failed, row.kept, row.own) == (failed, not failed, "kept")


def test_line_field_tells_content_from_junk(spark):
    rng = random.Random(3)
    good = [(i, f"{prose(rng, 60)}\n{prose(rng, 40)}") for i in range(60)]
    bad = [(i, "\n".join(" | ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(3))) for i in range(60, 120)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    table = documents(spark, good + bad + [(None, None)])
    field = line_quality.train_field(table, labels)
    kept = line_quality.good_documents(table, field)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(60)) and kept.columns == table.columns
    assert line_quality.train_field(table, labels.where("quality = 1")) is None


def test_decoding_is_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(50):
        field = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(5, 3)).tolist()

        def score(path):
            own = sum(float(np.dot(x, field.weights)) for x, label in zip(lines, path) if label)
            return own + sum(field.moves[a, b] for a, b in zip(path, path[1:]))

        paths = [[n >> k & 1 for k in range(5)] for n in range(32)]
        assert score(field.decode(lines)) == pytest.approx(max(map(score, paths)))


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Short text"), (904, "short  TEXT"), (905, "ÉTÉ"), (906, "été")]
    for family in range(12):
        words = prose(rng, rng.choice((30, 120, 400))).split()
        for copy in range(rng.choice((1, 3, 120 if family == 0 else 9))):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                changed[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((family * 200 + copy + 1000, " ".join(changed)))
    rows.append(rows[-1])
    sets = [shingles(text, 4) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    expected = sorted((rows[i][0], len(sets[i]), first[group[i]]) for i in range(len(rows)))
    table = documents(spark, rows).withColumnRenamed("doc_id", "key")
    found = near_duplicates.near_duplicate_groups(table, width=4).collect()
    assert sorted(tuple(row) for row in found) == expected


def test_edited_copies_are_linked_by_their_original(spark):
    """Each copy has other words replaced, so that it is near the original but
    not near the other copies."""
    rng = random.Random(8)
    original = prose(rng, 600).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 701):
        changed = list(original)
        for place in rng.sample(range(600), 15):
            changed[place] = rng.choice(WORDS)
        rows.append((i, " ".join(changed)))
    sets = [shingles(text, 4) for _, text in rows]
    assert all(len(sets[0] & s) >= 0.8 * len(sets[0] | s) for s in sets)
    table = documents(spark, rows).withColumnRenamed("doc_id", "key")
    assert {row.group for row in near_duplicates.near_duplicate_groups(table, width=4).collect()} == {0}


def test_no_groups_in_empty_table(spark):
    table = documents(spark, []).withColumnRenamed("doc_id", "key")
    assert near_duplicates.near_duplicate_groups(table).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(f"{i * 7919 % 97:02}", f"{(i + 1) * 7919 % 97:02}") for i in range(96)] + [("hub", f"x{i}") for i in range(50)]
    found = components.connected_components(spark.createDataFrame([*links, ("hub", "hub")], "a string, b string")).collect()
    assert {row.component for row in found} == {"00", "hub"} and len(found) == 97 + 51


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 1, 5, 40, 40, 3000])) for i in range(900)]
    rows += [(i, "tiny", 2) for i in range(900, 910)] + [(None, "a", 40), (5, "a", 40), (5, "a", 40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = source_mix.mix_sources(table, ["doc_id"]).collect()
    total = sum(size for *_, size in rows)
    assert len(mix) == len(rows) and all(0 <= row.copies <= 3 for row in mix)
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(total)
    for source in ("a", "b", "c", "tiny", None):
        own = [row for row in mix if row.source == source]
        assert own[0].source_size == sum(row.size for row in own) and own[0].target <= 3 * own[0].source_size
        assert abs(sum(row.copies * row.size for row in own) - own[0].target) <= 1
    again = source_mix.mix_sources(table.repartition(7), ["doc_id"]).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert source_mix.mix_sources(table.limit(0), ["doc_id"]).collect() == []


def test_rates_solve_the_balance(spark):
    cells, total = [(3000, 3), (40, 50), (5, 70), (1, 9)], 3000 * 3 + 40 * 50 + 5 * 70 + 9
    shares = (0.0, 0.01, 0.5, 1.0, 2.4, 2.999, 3.0, 5.0)
    rows = [(str(share), False, *cell, total, share * total) for share in shares for cell in cells]
    schema = "of_source string, no_source boolean, size long, documents long, source_size long, target double"
    found = source_mix.balanced_rates(spark.createDataFrame(rows, schema)).collect()
    for share in shares:
        given = sum(row.rate * row.size * row.documents for row in found if row.of_source == str(share))
        assert given == pytest.approx(min(share, 3) * total, rel=1e-6)


def plain_targets(sizes: dict) -> dict:
    """Targets by weight 1, 2, 3; what exceeds 3 times a source goes round again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[name] for name in full)
        free = sum(weights[name] for name in names if name not in full)
        targets = {name: 3 * sizes[name] if name in full else rest * weights[name] / free for name in names}
        over = {name for name in names if targets[name] > 3 * sizes[name]}
        if not over:
            return targets
        full |= over


def test_targets_match_plain_sharing(spark):
    for sizes in ({"a": 100, "b": 1, "c": 2, None: 50}, {"b": 10, "a": 900, "z": 5, "c": 40, "é": 7}, {"a": 5}):
        found = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, words long")).collect()
        assert {row.source: row.target for row in found} == pytest.approx(plain_targets(sizes))


def test_mix_keeps_columns_with_the_names_of_added_ones(spark):
    table = spark.createDataFrame([(1, "a", 5, "mine", 7), (2, None, 5, None, 8)], "doc_id long, source string, size long, Copies string, nth int")
    mix = source_mix.mix_sources(table, ["doc_id"])
    assert mix.columns == ["doc_id", "source", "size", "own_Copies", "nth", "source_size", "target", "copies"]
    assert sorted((row.doc_id, row.own_Copies, row.nth) for row in mix.collect()) == [(1, "mine", 7), (2, None, 8)]


def test_training_lines_come_from_all_over_a_document():
    for count in (0, 1, 32, 33, 100, 128):
        assert sum(line_quality.training_runs(list(range(count))), []) == list(range(count))
    runs = line_quality.training_runs(list(range(4000)))
    assert [len(run) for run in runs] == [32] * 4 and [run[0] // 1000 for run in runs] == [0, 1, 2, 3]


def test_toxicity_is_learned_from_other_folds(spark):
    """The insults are made up for the test."""
    rng = random.Random(6)
    insults = ["zorkhead", "zorkface", "grumlout", "pifwit"]
    rows = []
    for i in range(600):
        words = prose(rng, rng.choice((60, 200))).split()
        if i % 5 == 0:
            for _ in range(len(words) // 30):
                words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    table = documents(spark, [*rows, (None, None), (700, "")])
    scored = toxicity.score_toxicity(table, labels, usable=toxicity.fold() != 0)
    held = scored.where(toxicity.fold() == 0).collect()
    right = [(row.score >= 0.5) == (row.doc_id is not None and row.doc_id < 600 and row.doc_id % 5 == 0) for row in held]
    assert scored.count() == 602 and len(held) > 80 and sum(right) / len(right) > 0.95
    assert {row.score for row in toxicity.score_toxicity(table, labels.where("toxic = 0")).collect()} == {0.0}

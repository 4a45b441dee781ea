import random
from collections import Counter, defaultdict

from tidewater.llm.line_chunks import LEAST_LINES, LEAST_WORDS, remove_repeated_passages


def words(name, number):
    return " ".join(f"{name}{k}" for k in range(number))


def cleaned(spark, rows, schema="doc_id long, text string, gone string"):
    return {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()}


def test_a_passage_stays_in_the_first_document_only(spark):
    passage = "\n".join(words(f"p{k}_", 15) for k in range(8))
    own = [words(f"own{k}_", 70) for k in range(6)]
    rows = [(k, f"heading\n{own[k]}\n{passage}\n{own[k]} end", "x") for k in range(4)]
    rows += [(4, f"{passage}\n{own[4]}", "x"), (5, own[5] + "\nheading", None)]
    found = cleaned(spark, rows)
    assert found[0].text == rows[0][1] and found[0].removed_lines == 0
    for k in range(1, 4):
        assert found[k].text == f"heading\n{own[k]}\n{own[k]} end" and found[k].removed_lines == 8 and found[k].gone == "x"
    assert found[4].text == own[4] and found[5].text == rows[5][1]


def test_one_long_line_is_a_passage_and_short_ones_are_not(spark):
    long, short = words("long", 51), words("short", 20)
    found = cleaned(spark, [(k, f"{short}\n{long}\nown {k}", "") for k in range(3)])
    assert found[0].text == f"{short}\n{long}\nown 0"
    assert found[2].text in (f"{short}\nown 2", "own 2")
    assert cleaned(spark, [(k, f"own {k}\n{short}\n{k} own", "") for k in range(3)])[2].removed_lines == 0


def test_copies_become_empty_and_odd_rows_pass(spark):
    text = words("a", 60) + "\n" + words("b", 60)
    rows = [(1, text, ""), (2, text, ""), (3, None, ""), (4, "", ""), (5, "", ""), (6, "\n\n", "")]
    found = cleaned(spark, rows)
    assert {k: r.text for k, r in found.items()} == {1: text, 2: "", 3: None, 4: "", 5: "", 6: "\n\n"}


def test_repeated_rows_are_cut_alike_and_repeats_within_a_text_go(spark):
    line = words("x", 55)
    frame = spark.createDataFrame([(2, line), (2, line), (1, f"{line}\nmiddle\n{line}"), (None, "own")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text) for r in remove_repeated_passages(frame).collect())
    assert found == [(0, "own"), (1, f"{line}\nmiddle"), (2, ""), (2, "")]


def test_a_passage_goes_whole_from_documents_that_have_copies(spark):
    passage = "\n".join(words(f"p{k}_", 12) for k in range(6))
    own = [words(f"own{k}_", 30) for k in range(12)]
    rows = [(10 * k + copy, f"{own[k]}\n{passage}\n{own[k]} end", "") for k in range(12) for copy in range(2)]
    found = cleaned(spark, rows)
    assert found[0].text == rows[0][1]
    assert all(found[10 * k].text == f"{own[k]}\n{own[k]} end" for k in range(1, 12))


def test_more_repeated_lines_than_slots_take_no_short_line_away(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.common.SLOTS", 1)
    passage = "\n".join(words(f"p{k}_", 15) for k in range(4))
    rows = [(k, f"heading\n{words(f'a{k}_', 60)}\n\n{words(f'b{k}_', 60)}\n{passage}\n{words(f'c{k}_', 9)}", "") for k in range(9)]
    found = cleaned(spark, rows)
    assert found[0].text == rows[0][1]
    assert all(found[k].text == rows[k][1].replace(f"\n{passage}", "") for k in range(1, 9))


def test_short_lines_in_a_new_order_are_no_passage(spark):
    lines = [words(f"s{k}_", 9) for k in range(11)]
    rows = [(step, "\n".join(lines[k * step % 11] for k in range(11)), "") for step in range(1, 6)]
    assert all(r.removed_lines == 0 for r in cleaned(spark, rows).values())


def test_empty_table(spark):
    assert cleaned(spark, []) == {}


def cut_by_hand(texts):
    """The same removal with plain sets of neighbours and whole stretches; texts by document number."""
    lines = {k: text.split("\n") for k, text in texts.items()}
    before, after, places = defaultdict(set), defaultdict(set), Counter()
    for own in lines.values():
        for left, line, right in zip([None, *own], own, [*own[1:], None], strict=False):
            before[line].add(left)
            after[line].add(right)
            places[line] += 1
    stretches = {}
    for k, own in lines.items():
        found = []
        for at, line in enumerate(own):
            if places[line] < 2:
                continue
            last = found[-1] if found else None
            if last and last[-1] == at - 1 and len(after[own[at - 1]]) == 1 and len(before[line]) == 1:
                last.append(at)
            else:
                found.append([at])
        stretches[k] = found
    follow = lambda a, b: b[0] == a[-1] + 1
    pairs = Counter((lines[k][a[0]], lines[k][b[0]]) for k, s in stretches.items() for a, b in zip(s, s[1:], strict=False) if follow(a, b))

    def runs(k, parts, joined):
        groups = []
        for part in parts:
            if groups and follow(groups[-1][-1], part) and joined(groups[-1][-1], part):
                groups[-1].append(part)
            else:
                groups.append([part])
        for group in groups:
            filled = [lines[k][at] for part in group for at in part if lines[k][at].strip()]
            if len(filled) >= LEAST_LINES or sum(len(x.split()) for x in filled) >= LEAST_WORDS:
                yield group

    seen, result = set(), {}
    passages = {k: list(runs(k, s, lambda a, b, k=k: pairs[lines[k][a[0]], lines[k][b[0]]] > 1)) for k, s in stretches.items()}
    for k in sorted(lines):
        gone = set()
        for passage in passages[k]:
            again = []
            for part in passage:
                if lines[k][part[0]] in seen:
                    again.append(part)
                seen.add(lines[k][part[0]])
            gone.update(at for group in runs(k, again, lambda a, b: True) for part in group for at in part)
        result[k] = "\n".join(line for at, line in enumerate(lines[k]) if at not in gone)
    return result


def test_equals_removal_by_hand(spark):
    dice = random.Random(5)
    passages = [[words(f"p{n}_{k}_", dice.randint(1, 9)) for k in range(dice.choice([1, 2, 4, 60]))] for n in range(12)]
    common = ["", "heading", words("common", 60)]
    texts = {}
    for k in range(80):
        parts = [dice.choice([dice.choice(passages), [dice.choice(common)], [f"own {k} {n}"]]) for n in range(dice.randint(1, 7))]
        texts[k] = "\n".join(line for part in parts for line in part)
    found = cleaned(spark, [(k, text, "") for k, text in texts.items()])
    assert {k: r.text for k, r in found.items()} == cut_by_hand(texts)
    assert sum(r.removed_lines > 0 for r in found.values()) > 20


def test_short_passages_of_several_lines_go(spark):
    rows = [(k, f"own {k}\nfirst line\nsecond line\nthird line\n{k} own", "") for k in range(3)]
    assert cleaned(spark, rows)[2].text == "own 2\n2 own"


def test_passages_in_scripts_without_spaces_go(spark):
    passage = "".join(chr(0x4E00 + 7 * k) for k in range(800))
    found = cleaned(spark, [(1, f"own\n{passage}", ""), (2, f"{passage}\nother", "")])
    assert (found[1].text, found[2].text) == (f"own\n{passage}", "other")


def test_a_line_put_into_a_long_passage_moves_only_near_borders(spark):
    passage = [words(f"p{k}_", 3) for k in range(200)]
    changed = [*passage[:100], "put in", *passage[100:]]
    found = cleaned(spark, [(1, "\n".join(passage), ""), (2, "\n".join(changed), ""), (3, "\n".join(passage), "")])
    assert (found[2].text, found[3].text) == ("put in", "")

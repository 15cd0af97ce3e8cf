from eventide.llm import passages
from tests.llm.conftest import ODD_TEXTS, prose

SHARED = f"{prose(900, 20).capitalize()}. To it. {prose(901, 25).capitalize()}! {prose(902, 15).capitalize()}."
COMMON = prose(903, 8) + "."


def sentences(seed, count=6):
    return " ".join(prose(seed * 50 + i, 12).capitalize() + "." for i in range(count))


def test_a_shared_passage_stays_in_its_first_document(spark, make_documents, save):
    texts = [sentences(1), f"{sentences(2)} {SHARED} {sentences(3)}", f"{sentences(4)}\n{SHARED.upper()}\n{COMMON}",
             f"{SHARED} {sentences(5)}", f"{COMMON}\n{sentences(6)}"]
    rows = {r.doc_id: r for r in passages.deduplicated_texts(spark, save(documents=make_documents(texts))).collect()}
    assert [rows[i].text for i in (0, 1, 4)] == [texts[i] for i in (0, 1, 4)]
    assert rows[2].text == f"{sentences(4)}\n{COMMON}" and rows[3].text == sentences(5)
    for i in (2, 3):
        (span,) = rows[i].removed
        assert texts[i][span.start:span.end].lower() == SHARED.lower() and span.first_doc_id == 1


def test_copies_odd_texts_and_columns(spark, make_documents):
    copy = sentences(9)
    frame = make_documents([copy, *ODD_TEXTS, copy]).withColumnRenamed("lang", "repeated")
    frame = frame.unionByName(frame.where("doc_id = 0"))
    result = passages.without_repeats(frame)
    assert result.columns == frame.columns
    texts = [(r.doc_id, r.text, r.n_chars) for r in result.collect()]
    assert texts.count((0, copy, len(copy))) == 2
    assert (len(ODD_TEXTS) + 1, "", 0) in texts and len(texts) == len(ODD_TEXTS) + 3
    kept = {i: text for i, text, _ in texts}
    first_copy = ODD_TEXTS.index(prose(1))
    assert all(kept[i + 1] == text for i, text in enumerate(ODD_TEXTS) if i != first_copy + 1)
    assert kept[first_copy + 2] == ""
    assert passages.without_repeats(frame.limit(0)).count() == 0


def test_passages_within_sentences_go_whole(spark, make_documents):
    """The pasted words begin and end inside sentences of the later text, and are short sentences themselves."""
    pasted = [prose(910, 53), f"{prose(911, 14)}. {prose(912, 3)}. {prose(913, 3)}! {prose(914, 16)}"]
    texts = [f"{prose(920, 9)} {pasted[0]} {prose(921, 9)}. {pasted[1]}, {prose(922, 5)}",
             f"{prose(923, 7)} {pasted[0]}, {prose(924, 40)} ({pasted[1].upper()}) {prose(925, 7)}.",
             f"{prose(926, 7)} {' '.join(pasted[0].split()[:29])} {prose(927, 7)}"]
    rows = {r.doc_id: r for r in passages.remove_repeated(make_documents(texts)).collect()}
    assert [rows[0].text, rows[2].text] == [texts[0], texts[2]]
    assert rows[1].text == f"{prose(923, 7)} {prose(924, 40)} {prose(925, 7)}."
    assert [texts[1][s.start:s.end] for s in rows[1]._removed] == [pasted[0] + ",", f"({pasted[1].upper()})"]


def test_different_short_sentences_between_repeated_ones_stay(spark, make_documents):
    one, other = f"{prose(930, 20)}.", f"{prose(931, 20)}."
    texts = [f"{one} {prose(932, 2)}. {other}", f"{one} {prose(933, 2)}. {other}"]
    assert {r.text for r in passages.remove_repeated(make_documents(texts)).collect()} == set(texts)


def test_a_line_that_repeats_keeps_one_whole_passage(spark, make_documents):
    """The first thirty words are the passage that stays; another document has only repeats."""
    line = prose(940, 10)
    rows = {r.doc_id: r.text for r in passages.remove_repeated(make_documents(["\n".join([line] * 8), "\n".join([line] * 8)])).collect()}
    assert rows == {0: "\n".join([line] * 3), 1: ""}

import pytest

from tessera.llm.decontamination import SIMILARITY, contaminated, leaked_items, slot_consistency

# A made-up exercise with six numbers, one of them with a unit.
EXERCISE = (
    "a farmer keeps 12 hens in a small yard and every hen lays about 5 eggs each week while "
    "the baker next door buys 30 of them and pays 2 coins for each so that after 9 weeks the "
    "farmer can buy 4 more hens from the market"
).split()


def _edited(change, at):
    words = list(EXERCISE)
    if change == "inserted":
        words.insert(at, "really")
    else:
        del words[at]
    return "some words before it " + " ".join(words) + " and some after it"


@pytest.mark.parametrize("change", ["inserted", "deleted"])
@pytest.mark.parametrize("at", [8, 18, 22, 30])
def test_slots_are_found_on_both_sides_of_an_edit(change, at):
    slots, consistent = slot_consistency(_edited(change, at), " ".join(EXERCISE))
    assert (slots, consistent) == (7, 7)


def test_slots_of_two_copies_are_not_mixed():
    item = "take 3 red apples and 3 green pears then add 3 ripe plums to the 3 old bowls"
    other = item.replace("3", "7")
    assert slot_consistency(f"{item} {other}", item) == (4, 4)
    mixed = "take 3 red apples and 4 green pears then add 5 ripe plums to the 6 old bowls"
    slots, consistent = slot_consistency(mixed, item)
    assert consistent < SIMILARITY * slots


# Made-up benchmark items and documents that quote them.
ITEMS = [
    (1, "What is the capital of France?"),
    (2, "Does Alice have more than 5 km to walk?"),
    (3, "On the way to school Peter Brown met Mary and gave her 3 pens for 20 cents before the bell rang at 8 in the morning"),
]
COPIES = [
    (1, "1) What is the capital of France?"),
    (1, "- What is the capital of France? Paris"),
    (1, "Somebody asked What is the capital of Spain and left"),
    (1, "WHAT IS THE CAPITAL OF FRANCE?"),
    (1, "Quiz night: What Is The Capital Of France?"),
    (2, "* Does Alice have more than 5 km to walk?"),
    (2, "2) Does Maria have more than 7 km to walk?"),
    (2, "then: DOES ALICE HAVE MORE THAN 9 KM TO WALK?"),
    (3, ITEMS[2][1].upper()),
    (3, ITEMS[2][1].title()),
    (3, ITEMS[2][1].replace(" ", "\n")),
    (3, ITEMS[2][1].replace("Peter Brown", "Anna\nBerg").replace("20 cents", "30\r\n cents")),
]
OTHERS = ["Paris is the capital of France.", "What is the price of bread?", "WHAT IS THE COLOUR OF THE SKY?", "", None]


def test_copies_are_found_in_any_context_case_and_wrapping(spark):
    texts = [text for _, text in COPIES] + OTHERS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert sorted((r["id"], r["item_id"]) for r in found) == [(n, item) for n, (item, _) in enumerate(COPIES)]


def test_a_name_beside_capitalised_words_is_still_the_same():
    item = "yesterday Alice ate as many plums as her brother did and her brother thanked Alice"
    assert slot_consistency(f"{item} Then they left", item) == (2, 2)


def test_short_items_are_found_where_they_stand_on_their_own(spark):
    # Made-up items of one to four words, and made-up texts that quote them or only share their words.
    items = ["Who wrote Hamlet?", "Photosynthesis", "Name two primes.", "2 + 2 = ?", "What is\nrust"]
    filler = "The river was calm that day and nobody spoke of it again"
    quotes = ['{f}. Who wrote Hamlet? {f}.', '{f} "photosynthesis" {f}', "1) NAME TWO PRIMES\n{f}", "{f}\n2 + 2 = ?\n{f}", "{f}: what is rust? {f}"]
    clean = ["{f} who wrote Hamlet and left {f}", "{f} photosynthesis needs light {f}", "{f}. Name two primes below ten. {f}", "{f} 2 + 2 = 4 is known {f}", "{f}. What is rust made of? {f}"]
    docs = [(n, t.format(f=filler), "x") for n, t in enumerate(quotes)] + [(100 + n, t.format(f=filler), "x") for n, t in enumerate(clean)]
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, "")], "item_id long, text string")
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string, literal string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, n) for n in range(len(items))}
    assert all(r["similarity"] == 1 and r["slots"] == r["consistent_slots"] for r in found)

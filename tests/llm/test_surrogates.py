import re

from tessera.llm.surrogates import replace_personal_data

# Made-up phone numbers in common formats.
PHONES = [
    "+1 (212) 555-0187", "(212) 555-0187", "212-555-0187", "212.555.0187", "212 555 0187", "1-800-555-0199",
    "+33 1 23 45 67 89", "06 12 34 56 78", "020 7946 0958", "(020) 7946 0958", "+44 20 7946 0958", "+44 (0)20 7946 0958",
    "030 1234567", "0171/1234567", "+49 30 1234567", "044 668 18 00", "03-1234-5678", "+12125550187",
]
OTHER_DIGITS = [
    "2024-01-15", "01.02.2024 10:30", "01-02-2024", "01.02.24 10.30", "version 1.2.3", "10.15.7.1234", "1 234 567", "0-306-40615-2",
    "(1999) 12 345", "3.14159265", "100 200 3000", "2024-01-15 10:30:00",
]


def _replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r["text"], r["replaced"]) for r in sorted(replace_personal_data(docs, "key").collect())]


def test_phone_numbers_in_common_formats(spark):
    found = _replaced(spark, [f"Call {phone} today" for phone in PHONES])
    for phone, (text, replaced) in zip(PHONES, found):
        assert replaced == 1 and phone not in text, phone
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {phone} today")


def test_other_digits_stay(spark):
    texts = [f"See {digits} for more" for digits in OTHER_DIGITS]
    assert _replaced(spark, texts) == [(text, 0) for text in texts]


def test_all_names_of_a_person_are_replaced_wherever_they_stand(spark):
    # Made-up people.
    texts = [
        "Dr. Anna Berg called. Berg said that Anna's car and BERG's house are Bergen blue.",
        "Mr John Paul Smith left. Later Smith came back.",
        "Prof. J. Miller-Stone met Mrs O'Brien; O'Brien thanked Miller-Stone.",
        "Prof. Dr. Anna Berg spoke.",
    ]
    (first, n), (second, m), (third, k), (fourth, _) = _replaced(spark, texts)
    match = re.fullmatch(r"Dr\. (\w+) (\w+) called\. (\w+) said that (\w+)'s car and (\w+)'s house are Bergen blue\.", first)
    given, surname, again, given_again, capitals = match.groups()
    assert (again, given_again, capitals) == (surname, given, surname.upper()) and surname != "Berg" and n == 4
    first_given, berg = given, surname
    given, surname, again = re.fullmatch(r"Mr (\w+) (\w+) left\. Later (\w+) came back\.", second).groups()
    assert again == surname != "Smith" and m == 2
    assert not re.search("Miller|Stone|Brien", third) and k == 4
    assert fourth == f"Prof. Dr. {first_given} {berg} spoke."


def test_namesakes_stay_different_people(spark):
    # Made-up people: 200 share a surname, one of them is met with and without a telling form of address.
    given = [f"{a}{b}{c}" for a in "BDFGK" for b in ("an", "el", "or", "um") for c in ("a", "o", "is", "us", "em", "in", "ar", "ul", "od", "ek")]
    texts = ["Mr John Smith met Mr Peter Smith.", "Dr. John Smith met Mrs Anna Smith.", *(f"Mr {name} Smith" for name in given)]
    (first, _), (second, _), *others = _replaced(spark, texts)
    john, surname, peter, again = re.fullmatch(r"Mr ([\w ]+) (\w+) met Mr ([\w ]+) (\w+)\.", first).groups()
    assert john != peter and surname == again != "Smith"
    assert re.fullmatch(rf"Dr\. {john} {surname} met Mrs [\w ]+ {surname}\.", second)
    assert len({text for text, _ in others}) == len(given)


def test_very_long_mentions(spark):
    names, labels = " ".join(["Word"] * 100_000), ".".join(["label"] * 100_000)
    for text, replaced in _replaced(spark, [f"Dr. {names} spoke", f"write to me@{labels} now"]):
        assert replaced >= 1 and text.endswith((" spoke", " now"))


def test_odd_rows_and_clashing_columns(spark, odd_documents):
    # Made-up addresses.
    mail = "write to jo@example.org"
    rows = [(1, mail, 5, "a"), (1, mail, 5, "a"), (None, mail, 6, "b"), (2, None, 7, "c"), (3, "", 8, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, news int, copies string")
    out = replace_personal_data(docs, "key")
    assert out.columns == [*docs.columns, "replaced"] and out.count() == 5
    found = {(r["doc_id"], r["text"], r["replaced"]) for r in out.collect()}
    assert len(found) == 4 and {(2, None, 0), (3, "", 0)} < found and len({t for _, t, n in found if n}) == 1
    same = replace_personal_data(odd_documents, "key")
    assert sorted(map(str, same.drop("replaced").collect())) == sorted(map(str, odd_documents.collect()))
    assert replace_personal_data(docs.limit(0), "key").collect() == []


def test_another_key_gives_other_surrogates(spark):
    docs = spark.createDataFrame([(1, "write to jo@example.org")], "doc_id long, text string")
    assert replace_personal_data(docs, "one").first()["text"] != replace_personal_data(docs, "two").first()["text"]

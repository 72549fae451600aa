"""Secret scan against the plain patterns; all credentials here are made up for the test."""

import random
import re
import string
from math import log2

from tagflow.llm import secret_scan

SCHEMA = "doc_id long, text string, n_chars long"
KEY = "q7Rt2LmZ0xWv9KpB4sNd8HyGf3Jc"


def plain(text):
    assign = re.compile(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
                        r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9+/_.=-]+)")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_fixed_forms_match_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["token", "TOKEN", "paſſword", "password", "api_Key", "apikey", "secret", ":", "=", " ", '"', "'",
              "abc", "abcdef", "é", "AKIA", "AKIA" + "Z9" * 9, "0a1b2c3d" * 3, "f" * 23, "_", "\n", ".", "🙂"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        found = secret_scan.find_secrets(text.encode())
        assert [s for s in found if s[1] < 3] == plain(text), repr(text)


def test_moving_entropy_matches_counting_each_window():
    rng = random.Random(9)
    for _ in range(200):
        run = "".join(rng.choices("abcdefgh0123XYZ+/", k=rng.randint(20, 60)))
        covered = set()
        for at in range(len(run) - 19):
            part = run[at:at + 20]
            entropy = -sum(part.count(c) / 20 * log2(part.count(c) / 20) for c in set(part))
            least = next(t for members, t in secret_scan.CLASSES if set(part) <= members)
            if re.search("[0-9]", part) and entropy >= least - 1e-12:
                covered |= set(range(at, at + 20))
        found = {k for a, b in secret_scan.random_stretches(run) for k in range(a, b)}
        assert found == covered


def test_keys_joined_to_fixed_forms_are_found():
    access, checksum = "AKIA" + "Z9" * 8, "0a1b2c3d4e5f" * 3
    for known in (access, checksum):
        n = len(known)
        kind = 1 if known == access else 2
        for joint in "/_-=+":
            assert secret_scan.find_secrets(f"{known}{joint}{KEY}".encode()) == [(0, kind, n), (n + 1, 3, n + 1 + len(KEY))]
            assert secret_scan.find_secrets(f"{KEY}{joint}{known}".encode()) == [
                (0, 3, len(KEY)), (len(KEY) + 1, kind, len(KEY) + 1 + n)]
    assert secret_scan.redacted(f"{access}/{KEY}".encode()) == "[access removed]/[entropy removed]"
    assert secret_scan.find_secrets(f"sha256={checksum}".encode()) == [(7, 2, 7 + len(checksum))]


def test_sample_words_speak_only_for_their_own_part():
    for run in (f"/examples/deploy/{KEY}", f"sample_rate_key={KEY}", f"{KEY}/dummy", f"{KEY}-EXAMPLE{KEY}"):
        at = run.index(KEY)
        covered = {k for a, _, b in secret_scan.find_secrets(run.encode()) for k in range(a, b)}
        assert covered >= set(range(at, at + len(KEY))), run
    blob = "".join(random.Random(3).choices("abcdefghijkmnpqrstuvwyzABCDEFGHJKLMNPQRSTUVWYZ23456789+/", k=600))
    for long in (blob, blob.replace("/", "a").replace("+", "b")):
        run = long[:300] + "xxxx" + long[300:]
        found = [(a, b) for a, _, b in secret_scan.find_secrets(run.encode())]
        assert found == secret_scan.random_stretches(run) and any(a < 300 and 304 < b for a, b in found)
    for run in (f"EXAMPLE{KEY}", f"{KEY}xxxx", "AWS_SECRET_ACCESS_KEY=wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
                "samples/123e4567-e89b-12d3-a456-426614174000"):
        assert secret_scan.find_secrets(run.encode()) == [], run


def test_the_length_of_a_run_changes_nothing():
    """Made-up random text around a sample word: what lies far from the word is found at any length."""
    text = "".join(random.Random(4).choices("abcdefghijkmnpqrstuvwyzABCDEFGHJKLMNPQRSTUVWYZ23456789", k=2000))
    for length in (70, 99, 101, 150, 2000):
        beyond = [(a + 45, b + 45) for a, b in secret_scan.random_stretches(text[40:length])]
        assert secret_scan.random_keys("dummy" + text[:length]) == beyond != [], length
        inside = text[:length] + "dummy" + text[:length]
        assert secret_scan.random_keys(inside) == secret_scan.random_stretches(inside), length


def test_random_keys_are_found_and_harmless_runs_are_not(spark):
    harmless = ["123e4567-e89b-12d3-a456-426614174000", "internationalisation-and-localisation",
                "a/path/to/2024/report/with/many/parts", "=" * 40, "EXAMPLE" + KEY]
    rows = [(1, f"é {KEY} end", 0), (2, " ".join(harmless), 0), (3, None, None), (4, "", 0), (5, f"token={KEY}", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan(docs).collect()}
    assert found == {1: [(2, 3, 2 + len(KEY))], 2: [], 3: [], 4: [], 5: [(0, 0, 6 + len(KEY))]}
    clean = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert clean[1].text == "é [entropy removed] end" and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text == rows[1][1] and clean[3].text is None
    assert secret_scan.redact(docs.limit(0)).count() == 0


def test_long_names_are_no_secrets_but_random_keys_are():
    """Made-up names of words and numbers, and made-up random keys."""
    rng = random.Random(8)
    words = ("account user profile version model learned test final data window count stream batch request response "
             "encryption signature public private record storage network message controller manager handler configuration "
             "versicherung fahrzeug haftpflicht rechnung kunden datos cuenta archivo montant facture client").split()

    def name():
        parts = rng.choices(words, k=4)
        parts.insert(rng.randint(1, 4), str(rng.randint(1, 2030)))
        return rng.choice([lambda: "_".join(parts), lambda: "".join(parts),
                           lambda: "".join(p.capitalize() for p in parts)])()

    def found(text):
        return any(kind == 3 for _, kind, _ in secret_scan.find_secrets(text.encode()))

    assert not any(map(found, ["sha256WithRSAEncryption", "Kraftfahrzeughaftpflichtversicherung2024",
                               "test_learned_text_models_r02_final_version"]))
    assert sum(found(name()) for _ in range(1000)) <= 20
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(1000)]
    assert sum(map(found, keys)) >= 970
    # A key joined to a name is still found, whole.
    spans = secret_scan.find_secrets(f"customer_account_service_{keys[0]}".encode())
    assert spans and spans[-1][2] == 25 + 32 and spans[-1][0] <= 25

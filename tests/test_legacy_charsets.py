"""Test charset detection and transcoding for files without a byte order mark (BOM)."""

import random
import re
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests import plain_files as plain
from tests.support import assert_rows, make_input_df
from vialhouse.plans.ingest.fetch import stage_files
from vialhouse.plans.ingest.legacy_charsets import (
    charset_guess_legacy,
    count_words,
    guess_charsets,
    transcode_known_charsets,
)

# Synthetic sentence pairs: the job receives the first as UTF-8 and the second in each listed legacy charset.
LANGUAGE_SAMPLES = [
    (
        "Пункт вакцинации работает ежедневно без выходных, запись по телефону или на сайте городской больницы",
        "Областная поликлиника принимает посетителей только после обеда",
        ["windows-1251", "KOI8-R", "IBM866", "ISO-8859-5"],
    ),
    (
        "Το εμβολιαστικό κέντρο λειτουργεί κάθε μέρα από το πρωί μέχρι το βράδυ για όλους τους πολίτες",
        "Γενικό νοσοκομείο Αθηνών, είσοδος από την κεντρική πύλη μόνο με ραντεβού",
        ["windows-1253"],
    ),
    (
        "Szczepień można dokonać w każdą środę, proszę wziąć dowód; główne wejście, piątek, łóżko, świąt",
        "Przychodnia w Łodzi będzie zamknięta, zgłoś się później; Śląsk, Gdańsk, część",
        ["windows-1250", "ISO-8859-2"],
    ),
    (
        "ワクチン接種センターは毎日開いています。予約は電話またはウェブでお願いします。",
        "東京の病院では、予約のない方も接種を受けられます。",
        ["Shift_JIS", "EUC-JP"],
    ),
    (
        "מרכז החיסונים פתוח בכל יום מהבוקר ועד הערב לכל התושבים",
        "בית החולים העירוני מקבל מבקרים רק בתיאום מראש",
        ["windows-1255"],
    ),
]


def files(spark, contents):
    return spark.createDataFrame(enumerate(contents), "file_id bigint, content binary")


def test_detects_and_transcodes_multilingual_text(spark):
    texts = [
        (f"id;name\n1;{utf8_text}\n", "utf-8") for utf8_text, _, _ in LANGUAGE_SAMPLES
    ]
    texts += [
        (f"id;name\n2;{legacy_text}\n", charset)
        for _, legacy_text, charsets in LANGUAGE_SAMPLES
        for charset in charsets
    ]
    texts += [
        ("id;name\n3;Hôpital\n", "utf-16-le"),
        ("id;name\n3;plain\n", "utf-16-be"),
        ("", "utf-8"),
    ]
    landed_df = files(spark, [text.encode(charset) for text, charset in texts] + [None])
    expected = [text.encode() for text, _ in texts] + [None]
    assert_rows(
        transcode_known_charsets(landed_df, guess_charsets(landed_df)),
        enumerate(expected),
    )


def test_western_charset_detection_accuracy_on_held_out_feeds(spark, sample_dir):
    texts = sorted(
        {
            file["text"]
            for file in plain.read_landed_files(sample_dir)
            if file["text"] and not file["text"].isascii()
        }
    )
    charsets = [
        "utf-8",
        "windows-1252",
        "utf-8",
        "ISO-8859-15",
        "utf-8",
        "macintosh",
        "utf-8",
        "IBM850",
    ]
    contents = [text.encode(charsets[n % 8], "ignore") for n, text in enumerate(texts)]
    matches = [
        contents[n].decode(guess) == contents[n].decode(charsets[n % 8])
        for n, guess, *_ in guess_charsets(files(spark, contents)).collect()
        if n % 2
    ]
    assert len(matches) == len(texts) // 2 and sum(matches) >= 0.98 * len(matches)


def test_detects_one_charset_per_file_without_bom(spark, data_dir):
    boms = (b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff")
    files_without_bom = {
        file["file_id"]: file
        for file in plain.read_landed_files(data_dir)
        if file["content"] is not None and not file["content"].startswith(boms)
    }
    guesses = charset_guess_legacy(spark, data_dir).collect()
    assert sorted(row.file_id for row in guesses) == sorted(files_without_bom)
    for row in guesses:
        file = files_without_bom[row.file_id]
        assert 0 < row.confidence <= 1
        text = file["content"].decode(row.charset, "replace")
        assert text == file["content"].decode(file["charset"], "replace")
        assert row.n_invalid == (
            0 if file["text"] is not None else text.count("\N{REPLACEMENT CHARACTER}")
        )


def test_counts_invalid_bytes_without_changing_detected_charset(spark):
    # The text and its corruption are synthetic.
    french_bytes = "Hôpital général;fermé à midi\n".encode("cp1252")
    corrupted = [
        french_bytes + b"\x81",
        french_bytes.replace(b"mid", b"mi\x81d") * 3,
        b"plain;\x81",
    ]
    guesses_df = guess_charsets(files(spark, [french_bytes, *corrupted])).select(
        "file_id", "charset", "n_invalid"
    )
    assert_rows(
        guesses_df,
        [(n, "windows-1252", n_invalid) for n, n_invalid in enumerate([0, 1, 3, 1])],
    )


def test_count_words_returns_one_entry_per_distinct_word_per_file(spark):
    # The file contents are synthetic.
    rng = random.Random(1)
    contents = [rng.randbytes(length) for length in [*range(200), 300_000]]
    contents += [
        "Hôpital;fermé à midi\n".encode("cp850") * 50_000,
        b"a" * 100_000 + b"\xe9",
        b"plain;text",
        None,
    ]
    word_pattern = re.compile(rb"[\x40-\xFF]+")
    expected = [
        (n, word.hex().upper(), count)
        for n, content in enumerate(contents)
        for word, count in Counter(word_pattern.findall(content or b"")).items()
        if not word.isascii()
    ]
    word_counts_df = files(spark, contents).select(
        "file_id", F.explode(count_words(F.col("content")))
    )
    assert_rows(word_counts_df.select("file_id", F.hex("key"), "value"), expected)


def test_fetch_decodes_strictly_with_detected_charset(spark, warehouse):
    # The text and its corruption are synthetic.
    text = "nom\nCentre médical de la Légion étrangère\n"
    contents = [
        text.encode("cp850"),
        text.encode("mac_roman"),
        text.encode(),
        text.encode("cp1252") + b"\x81",
    ]
    sources_df = make_input_df(
        spark, "feed_sources", [{"source_id": n, "dataset": "one"} for n in range(4)]
    )
    landed_files = [
        {"file_id": n, "source_id": n, "run_time": datetime(2022, 1, 1), "content": c}
        for n, c in enumerate(contents)
    ]
    log_df = stage_files(
        sources_df,
        make_input_df(spark, "feed_files", landed_files),
        warehouse,
        guess_charsets=True,
    )

    assert_rows(
        log_df.select("status", "text_md5"),
        [*[("staged", plain.md5(text))] * 3, ("decode_error", None)],
    )
    guesses_df = (
        warehouse.table("reports/charset_guesses")
        .read()
        .select("file_id", "charset", "n_invalid")
    )
    assert_rows(
        guesses_df, [(0, "IBM850", 0), (1, "macintosh", 0), (3, "windows-1252", 1)]
    )

"""Pseudonymize personally identifiable information (PII) with realistic, format-preserving surrogates.

Each surrogate is derived from a secret key and the entity's canonical value, so all spellings of an entity map to
the same surrogate across the corpus, and the mapping cannot be reversed without the key. Surrogates preserve the
entity type, the mention's format, the gender and script of names, and the validity of check digits.

Names are detected by a title, a known given name, or capitalization alone: two or three consecutive capitalized
words that do not appear in lowercase in the text, with no word in or before them that indicates a place, a work or
an organization. A name's gender is inferred from the titles used with it anywhere in the corpus.

1. Scan the corpus to extract its distinct entities.
2. Generate a surrogate per entity. Retry any that collide with a real entity or another surrogate until all are unique.
3. Scan the corpus again to rewrite the texts. First attempts are recomputed deterministically, so only overrides
   (retry counts and genders inferred from titles) need to be joined to the documents.
"""

import hmac
import ipaddress
import logging
import random
import string
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    length,
    lit,
    pandas_udf,
    size,
    struct,
    when,
    xxhash64,
)

from scoutline.llm.common import ScratchStorage, limit_arrow_batch_bytes, salted_lookup

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.scoutline.surrogates.secret"
TRIAL_KEY = "public key for trials"
MAX_DRAWS = 40

# Every match contains a digit or "@". Earlier alternatives take precedence when two overlap.
ENTITY_PATTERN = regex.compile(
    r"""
    (?<![\w.%+-]) [.%+-]*+ (?P<email> \w[\w.%+-]*+ @ (?:[\w-]++\.)+ \p{L}{2,} )
    | (?<!\w|[0-9][.,-]) (?:
        (?P<iban> [A-Z]{2}[0-9]{2} (?:[ ]?[A-Z0-9]{4}){3,7} (?:[ ]?[0-9]{1,3})? )
        | (?P<ipv4> (?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3} (?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]) )
        | (?P<ipv6> [0-9A-Fa-f]{4} (?:::?[0-9A-Fa-f]{1,4}){2,7} )
        | (?P<card> [0-9]{4}(?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{5} | [0-9]{14,19} )
        | (?P<ssn> [0-9]{3}-[0-9]{2}-[0-9]{4} )
        | (?:\+?1[ .-]?)? (?P<phone> (?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-]) [0-9]{3}[ .-][0-9]{4} )
        | 0 (?P<phone> [1-9] (?:[ .][0-9]{2}){4} | [1-9][0-9]{1,3} [ /-][0-9]{3,4} [ -]?[0-9]{3,4} )
        | \+(?:[17]|[0-9]{2})[ .-]? (?P<phone> \(?[0-9] (?:\)?[ .-]?\(?[0-9]){6,12} )
    ) (?!\w|[.,-][0-9])
    """,
    regex.VERBOSE,
)
DIGIT_OR_AT = regex.compile(r"[0-9@]")

# Common given names by script and gender. A capitalized word after a given name or a title is treated as a surname.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """alice amanda anna barbara camille carmen chloé claire elena elizabeth emily emma hannah
        helen isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria maría marie mary
        nathalie olivia patricia petra sabine sarah sophie susan ursula""",
    (
        "LATIN",
        "male",
    ): """andrew antoine carlos charles daniel david diego françois george hans jacques james
        javier john josé joseph juan jürgen klaus luis matthew michael miguel pablo paul peter pierre richard
        robert stefan steven thomas william wolfgang""",
    (
        "CYRILLIC",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("GREEK", "female"): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    ("GREEK", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
# Maps each title to the gender it implies, if any.
TITLE_GENDERS = {
    **dict.fromkeys("mrs ms miss frau madame mme señora sra госпожа".split(), "female"),
    **dict.fromkeys("mr herr monsieur señor sr господин".split(), "male"),
    **dict.fromkeys("dr prof".split()),
}
TITLES = set(TITLE_GENDERS)
# Stop words that often start a sentence or phrase and are not part of a name even when capitalized.
OPENING_WORDS = set(
    """a after all also an and as ask at before but by call contact dear for from hello hi how i if in it meet my no
    of on our please so thanks that the then they this to today we what when with yesterday you your
    das der die ein eine im le la les un une el los las""".split()
)
# Words that rule out a person name when they precede (THING_MARKERS) or occur in (THING_WORDS) a capitalized run.
THING_MARKERS = set(
    "a an the this in at near under das dem den der des ein eine im le la les el los".split()
)
THING_WORDS = set(
    """avenue bank bay city college commons company corp county east foundation gmbh group hospital inc institute
    island kingdom lake licence license ltd mount new north park public reserved rights river road saint san school
    software south square states street times union united university west""".split()
)
CAPITALIZED = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
CAPITALIZED_WORD = regex.compile(rf"(?<!\w){CAPITALIZED}(?!\w)")
NAME_PART = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]++(?:['’-]?\p{Lu}[\p{Ll}\p{M}]++)*+"
CAPITALIZED_RUN = regex.compile(rf"(?<!\w){NAME_PART}(?: {NAME_PART})++(?!\w)")
SENTENCE_START = regex.compile(r"(?r)(?:\A|[.!?\n])\s*\Z")
# Context required after a name at the start of a sentence, where capitalization alone is ambiguous.
AFTER_A_SUBJECT = regex.compile(
    r"\Z|[,:'’]| (?:and \p{Lu}|(?:\p{Ll}{2,6}ed|can|had|has|is|lives|met|said|says|sent|told|was|will|works|wrote)\b)"
)
WORD_BEFORE = regex.compile(r"(?r)(\w+) \Z")
CAPITALIZED_PAIR = regex.compile(
    rf"(?<!\w)({CAPITALIZED})(\.?) (?=(?:\p{{Lu}}\. )?({CAPITALIZED})(?!\w))"
)

# Consonants, vowels and suffixes used to generate synthetic names.
LETTERS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειο"),
}
GIVEN_NAME_ENDINGS = {
    "LATIN": {"female": ["la", "na", "ssa", "tte"], "male": ["bert", "ld", "nd", "s"]},
    "CYRILLIC": {"female": ["лина", "слава"], "male": ["мир", "слав"]},
    "GREEK": {"female": ["λία", "νη"], "male": ["νος", "της"]},
}
# Gendered surname suffixes, which surrogates preserve.
GENDERED_ENDING = regex.compile(r"(?:[оеё]ва?|ина?|ская|ский|ος|ης|ας|ου|η)$")


class PiiMention(NamedTuple):
    """An occurrence of a PII entity. ``value`` is canonical: lowercased, without separators or a country code.

    For names, ``gender`` is inferred from titles in the same text.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def find_identifiers(text: str) -> Iterator[PiiMention]:
    """Yield email addresses, IP addresses and numeric identifiers, matching only lines with a digit or "@"."""
    line_end = 0
    while hit := DIGIT_OR_AT.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.end()) % (len(text) + 1)
        for match in ENTITY_PATTERN.finditer(text, line_start, line_end):
            kind = match.lastgroup
            value = match[kind].lower()
            if kind == "ipv6":
                try:
                    value = ipaddress.IPv6Address(value).exploded
                except ValueError:
                    continue
            elif kind not in ("email", "ipv4"):
                value = "".join(filter(str.isalnum, value))
            # Treat 16 digits as a card number even if the Luhn check fails, since a mistyped number still leaks PII.
            if kind == "card" and len(value) != 16 and luhn_remainder(value):
                continue
            if kind != "iban" or iban_remainder(value) == 1:
                yield PiiMention(*match.span(kind), kind, value)


def find_capitalized_names(text: str) -> Iterator[str]:
    """Yield the lowercased parts of each run of capitalized words that looks like a person's full name."""
    for run in CAPITALIZED_RUN.finditer(text):
        parts = run[0].lower().split()
        previous = WORD_BEFORE.search(text, max(run.start() - 20, 0), run.start())
        previous = previous[1].lower() if previous else None
        while parts and (parts[0] in OPENING_WORDS or parts[0] in TITLES):
            previous = parts.pop(0)
        starts_sentence = not previous and SENTENCE_START.search(
            text, max(run.start() - 20, 0), run.start()
        )
        if starts_sentence and not AFTER_A_SUBJECT.match(text, run.end()):
            continue
        is_excluded = (
            previous in THING_MARKERS
            or THING_WORDS.intersection(parts)
            or OPENING_WORDS.intersection(parts)
        )
        if 2 <= len(set(parts)) == len(parts) <= 3 and not is_excluded:
            # A surname may be a common word, but the given name must not appear in lowercase outside an address.
            if not regex.search(
                rf"(?<![\w.@]){regex.escape(parts[0])}(?![\w@]|\.\w)", text
            ):
                yield from parts


def find_names(text: str) -> Iterator[PiiMention]:
    """Yield a mention for each part of a full or titled name, including standalone occurrences of those parts."""
    parts = set()
    genders = {}
    after_title_pos = None
    has_run = False
    for pair in CAPITALIZED_PAIR.finditer(text):
        first, period, second = map(str.lower, pair.groups())
        # A word directly after a title can start a full name even if it is not a known given name.
        starts_name = (
            first in GENDERS or pair.start() == after_title_pos
        ) and not period
        if (
            len(second) > 1
            and second not in TITLES
            and (first in TITLES or starts_name)
        ):
            parts |= {part for part in (first, second) if len(part) > 1} - TITLES
            if TITLE_GENDERS.get(first):
                genders.setdefault(second, set()).add(TITLE_GENDERS[first])
        after_title_pos = pair.start(3) if first in TITLES else None
        has_run = has_run or not period
    parts.update(find_capitalized_names(text) if has_run else ())

    for match in CAPITALIZED_WORD.finditer(text) if parts else ():
        if (part := match[0].lower()) in parts:
            gender = "/".join(sorted(genders.get(part, ()))) or None
            yield PiiMention(
                *match.span(),
                "given_name" if part in GENDERS else "surname",
                part,
                gender,
            )


def find_mentions(text: str | None) -> list[PiiMention]:
    """Return non-overlapping PII mentions in text order. A name inside an address counts as part of the address."""
    mentions = []
    for mention in sorted(
        [*find_identifiers(text or ""), *find_names(text or "")],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def randomize_characters(value: str, rng: random.Random) -> str:
    """Replace digits with random digits and letters with random letters of the same script. Keep other characters."""

    def randomize_character(character: str) -> str:
        if not character.isalpha():
            return rng.choice(string.digits) if character.isdigit() else character
        script = get_unicode_script(character)
        if script in LETTERS:
            consonants, vowels = LETTERS[script]
            return rng.choice(vowels if character in vowels else consonants)
        candidates = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
        return rng.choice(
            [
                c.lower()
                for c in candidates
                if c.isalpha() and get_unicode_script(c) == script
            ]
        )

    return "".join(map(randomize_character, value))


def generate_name(
    kind: str, value: str, attempt: int, gender: str | None, rng: random.Random
) -> str:
    """Generate a name with the same script and gender. Names grow with ``attempt``, so candidates never run out.

    An unknown name may be a given name or a surname. If titles imply its ``gender``, it gets a matching suffix.
    """
    script = get_unicode_script(value[0])
    if script not in LETTERS:
        return randomize_characters(value, rng)
    if kind == "given_name" and attempt == 0:
        return rng.choice(GIVEN_NAMES[script, GENDERS[value]].split())
    consonants, vowels = LETTERS[script]
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + attempt // 2)
    )
    if kind == "given_name":
        return stem + rng.choice(GIVEN_NAME_ENDINGS[script][GENDERS[value]])
    suffix = GENDERED_ENDING.search(value)
    if gender and not suffix:
        return stem + rng.choice(GIVEN_NAME_ENDINGS[script][gender])
    return stem + rng.choice(consonants) + (suffix[0] if suffix else "")


def generate_surrogate(
    key: str, kind: str, value: str, attempt: int, gender: str | None = None
) -> str:
    """Deterministically generate an entity's surrogate in canonical form."""
    rng = random.Random(
        hmac.digest(key.encode(), f"{kind} {attempt} {value}".encode(), "sha256")
    )
    if kind in ("given_name", "surname"):
        return generate_name(kind, value, attempt, gender, rng)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{randomize_characters('0' * (attempt // 4) + address, rng)}.{tld}"
    if kind == "ipv4":
        return ".".join(
            str(rng.randint(1, max_octet)) for max_octet in (223, 255, 255, 254)
        )
    if kind == "ipv6":
        return ipaddress.IPv6Address(1 << 125 | rng.getrandbits(125)).exploded
    if kind == "card":
        body = value[0] + randomize_characters(value[1:-1], rng)
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    if kind == "iban":
        account = randomize_characters(value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    return rng.choice("2345678") + randomize_characters(value[1:], rng)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a canonical surrogate with the case and separators of the original mention."""
    if kind in ("given_name", "surname"):
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind in ("ipv4", "ipv6"):
        return surrogate.upper() if original.isupper() else surrogate
    if kind == "email":
        aligned = zip(original.rjust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in aligned)
    characters = iter(surrogate.upper())
    return "".join(
        next(characters) if character.isalnum() else character for character in original
    )


def pseudonymize_text(
    text: str | None, key: str, draws: dict[tuple[str, str], tuple]
) -> tuple[str | None, list[dict]]:
    """Return the pseudonymized text and the spans of the surrogates within it.

    ``draws`` maps ``(kind, value)`` to ``(attempt, gender)``. Missing entities default to the first attempt.
    """
    chunks, spans, cursor, offset_shift = [], [], 0, 0
    for start, end, kind, value, _ in find_mentions(text):
        canonical = generate_surrogate(
            key, kind, value, *draws.get((kind, value), (0, None))
        )
        surrogate = match_original_format(text[start:end], kind, canonical)
        chunks += [text[cursor:start], surrogate]
        spans.append(
            {"kind": kind, "start": start + offset_shift, "length": len(surrogate)}
        )
        cursor = end
        offset_shift = offset_shift + len(surrogate) - (end - start)
    return ("".join(chunks) + text[cursor:] if spans else text), spans


def resolve_collisions(
    entities: DataFrame, key: str, scratch: ScratchStorage
) -> DataFrame:
    """Return each distinct ``entity`` with its ``gender`` and first collision-free attempt number (``draw``).

    A surrogate collides if it equals a real entity or another entity's surrogate. If several entities generate the
    same unused surrogate in one round, it is assigned to the first in sort order.
    """

    @pandas_udf("kind string, value string")
    def generate_surrogates(
        entity: pd.DataFrame, attempts: pd.Series, genders: pd.Series
    ) -> pd.DataFrame:
        rows = zip(entity["kind"], entity["value"], attempts, genders)
        return entity.assign(value=[generate_surrogate(key, *row) for row in rows])

    # Reserve every real value at attempt -1 so that it can never be assigned as a surrogate.
    reserved = entities.select(
        col("entity").alias("surrogate"), lit(-1).alias("draw"), "entity", "gender"
    )
    unresolved = entities
    for attempt in range(MAX_DRAWS):
        candidates = unresolved.withColumn("draw", lit(attempt))
        candidates = candidates.withColumn(
            "surrogate", generate_surrogates("entity", "draw", "gender")
        )
        reserved = scratch.store(
            reserved.unionByName(candidates)
            .groupBy("surrogate")
            .agg(F.min(struct("draw", "entity", "gender")).alias("winner"))
            .select("surrogate", "winner.*")
        )
        unresolved = scratch.store(
            unresolved.join(
                reserved.where(col("draw") == attempt), "entity", "left_anti"
            )
        )
        if unresolved.isEmpty():
            return reserved.where(col("draw") >= 0).select("entity", "draw", "gender")
    raise RuntimeError(
        f"Some format has too few values for distinct surrogates; gave up after {MAX_DRAWS} draws"
    )


def replace_personal_data(
    documents: DataFrame, key: str | None = None, spans_column: str | None = None
) -> DataFrame:
    """Replace names, email and IP addresses, and phone, card, bank and social security numbers in ``text``.

    ``key`` defaults to the session's ``spark.scoutline.surrogates.secret``. ``n_chars`` is set to the new length.
    If ``spans_column`` is given, it holds each surrogate's ``kind``, ``start`` and ``length`` in code points. All
    rows and other columns are preserved, and null, empty and PII-free texts are unchanged. Identical texts produce
    identical output.

    Empty input returns an empty DataFrame. Each task holds one batch of texts and their rewritten copies in memory.
    Raises ``RuntimeError`` if a format has so few possible values that collisions remain after 40 attempts.

    Raw PII is written to the checkpoint directory, which needs the same protection as the corpus. Everything but the
    overrides is deleted before this function returns; an enclosing ``removing_intermediates`` block deletes those.
    """
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)
    key = key or spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logger.warning(
            "Surrogates use a public key. Set %s before you release the result.",
            KEY_SETTING,
        )

    @pandas_udf("array<struct<kind: string, value: string, gender: string>>")
    def extract_entities(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: list({mention[2:] for mention in find_mentions(text)})
        )

    @pandas_udf(
        "text string, spans array<struct<kind: string, start: int, length: int>>"
    )
    def pseudonymize_batch(texts: pd.Series, overrides: pd.Series) -> pd.DataFrame:
        draws = (
            {(row["kind"], row["value"]): (row["draw"], row["gender"]) for row in rows}
            for rows in overrides
        )
        return pd.DataFrame(
            [
                pseudonymize_text(text, key, doc_draws)
                for text, doc_draws in zip(texts, draws)
            ],
            columns=["text", "spans"],
        )

    # Hash collisions on this join key are harmless: the documents share overrides, which apply corpus-wide anyway.
    scratch = ScratchStorage(spark, "entities")
    document_key = xxhash64("doc_id", "text").alias("document_key")
    mentions = scratch.store(
        documents.select(
            document_key, inline(extract_entities.asNondeterministic()("text"))
        )
        .select("document_key", struct("kind", "value").alias("entity"), "gender")
        .distinct()
    )
    # Assign a gender only if all of a name's titles agree. They may conflict for a surname shared by a family.
    gender = when(
        (F.min("gender") == F.max("gender")) & ~F.min("gender").contains("/"),
        F.min("gender"),
    )
    draws = resolve_collisions(
        mentions.groupBy("entity").agg(gender.alias("gender")), key, scratch
    )
    entity_overrides = draws.where((col("draw") > 0) | isnotnull("gender"))

    # Materialize the overrides so Spark knows their size and can broadcast them if small, avoiding a text shuffle.
    document_overrides = scratch.store(
        salted_lookup(
            mentions.drop("gender"),
            entity_overrides,
            "entity",
            spread_by="document_key",
        )
        .where(col("draw").isNotNull())
        .groupBy("document_key")
        .agg(
            collect_list(struct("entity.kind", "entity.value", "draw", "gender")).alias(
                "redraws"
            )
        )
    )
    scratch.discard_all_but(document_overrides)
    pseudonymized = (
        documents.select(document_key, struct("*").alias("row"))
        .join(document_overrides, "document_key", "left")
        .withColumn("new", pseudonymize_batch("row.text", coalesce("redraws", array())))
    )
    columns = {name: col("row")[name] for name in documents.columns}
    columns |= {"text": col("new.text"), "n_chars": length("new.text").cast("long")}
    columns |= {spans_column: col("new.spans")} if spans_column else {}
    return pseudonymized.select(*(value.alias(name) for name, value in columns.items()))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized ``text`` with the count and spans of its surrogates."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return replace_personal_data(documents, spans_column="surrogates").select(
        "doc_id", "text", size("surrogates").alias("n_replaced"), "surrogates"
    )

"""Personal data replaced by keyed surrogates of the same type and format.

E-mail and IP addresses, phone, card and social-security numbers, secret keys and
names after a title are found by one pattern. Every mention of an entity gets the
same surrogate, derived from it with a secret key: digits stay digits, letters keep
their case and script, names keep their gender. A check over all entities of the
corpus makes sure that no two get the same surrogate and that none gets the value of
a real one; those that would try again. Names are made and checked word by word, so
that a surname stays the same with and without a given name.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.session import shared_root

#: Characters of an entity that are replaced at a time.
BLOCK = 64
#: Texts that joining may send to every task to look up second tries.
BROADCAST_TEXTS = 100_000
HE, SHE, ANY = "Mr|Herr|Señor|Sr|Monsieur|г-н|господин", "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|г-жа|госпожа", "Dr|Prof"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: The host is one run of characters, not a repeated group: long ones would overflow the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?=[\p{L}\p{N}-]++\.[\p{L}\p{N}-])[\p{L}\p{N}.-]+(?<!\.)"
NAME = rf"(?<![\p{{L}}])(?:{HE}|{SHE}|{ANY})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
IP = rf"(?<![\p{{N}}.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[\p{{N}}])"
HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = (rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*[0-9])(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])")
#: With a country code; North American; French; German; Spanish; ten plain digits, where
#: the first one tells them from a time in seconds.
PHONE = (r"(?:(?<![\p{N}])\+[0-9](?:[ ./()-]{0,2}[0-9]){7,14}(?![\p{N}])"
         r"|(?<![\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{N}])"
         r"|(?<![\p{L}\p{N}.,_/-])(?:0[1-9](?:[ .-]?[0-9]{2}){4}|\(?0[1-9][0-9]{1,4}(?:\) ?|[ /-])[0-9]{3,4}[ -]?[0-9]{2,5}"
         r"|[6-9][0-9]{2}(?: [0-9]{3} (?!000)[0-9]{3}|(?: [0-9]{2}){3})|9[0-9] [0-9]{3}(?: [0-9]{2}){2}|[2-9][0-9]{2}[2-9][0-9]{6})"
         r"(?![\p{L}\p{N}_]|[ .,-][0-9]))")
CARD = (r"(?<![\p{L}\p{N}])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}(?:[ -]?[0-9]{3})?|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
        r"|3(?:0[0-5]|[689][0-9])[0-9][ -]?[0-9]{6}[ -]?[0-9]{4})(?![\p{L}\p{N}])")
SOCIAL = r"(?<![\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}-])"
SECRET = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}(?![\p{L}\p{N}])"
#: What tells a key that isn't hexadecimal: its own beginning, or a label before it.
PREFIX = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abeoprs]-|[prs]k_(?:live|test)_|sk-|AIza|hf_|npm_|eyJ"
LABEL = (r"(?i:pass(?:word|wd|wort)|contraseña|mot de passe|(?:api|access|secret|private|auth)[ _-]?(?:key|token)|secret|token)"
         r"[\"']?\s?[:=]\s?[\"']?")
KEY = (rf"(?<![\p{{L}}\p{{N}}])(?:(?:{PREFIX})(?=[A-Za-z_.-]*[0-9])[A-Za-z0-9_.-]{{15,}}(?<=[A-Za-z0-9])"
       rf"|{LABEL}(?=[^\s\"',;<>]*[0-9])[^\s\"',;<>]{{8,}}(?<=[\p{{L}}\p{{N}}=/+!$]))")
ENTITY = "|".join((EMAIL, NAME, IP, IPV6, KEY, PHONE, CARD, SOCIAL, SECRET))
#: Only texts with one of these can hold an entity.
HINT = rf"[@0-9]|(?:{HE}|{SHE}|{ANY})\.? \p{{Lu}}"
ALPHABETS = (("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
             ("[а-яё]", "абвгдежзийклмнопрстуфхцчшщэюя"), ("[А-ЯЁ]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
             (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"))
LATIN = "ba be bi bo da de di do fa fe ga ka ke ki la le li lo ma me mi mo na ne ni no ra re ri ro sa ta".split()
#: Begins the keys of name words, and of full names known to be women's.
WORD, WOMAN = "~", "~~"
#: What made-up name words end in; no ending is the end of another.
ENDINGS = "r|na|n|ова|ов|на|н"
CYRILLIC = "ба бе би бо да де ди до фа фе га ка ке ки ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са та".split()


def draw(key: str, *parts: Column) -> Column:
    """A pseudo-random non-negative number that only holders of the key can repeat."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def canonical(entity: Column) -> Column:
    """What mentions of one entity have in common: case never matters, and neither do
    separators in numbers or the title of a name."""
    number = entity.rlike(f"^(?:{PHONE}|{CARD}|{SOCIAL})$")
    return F.when(number, F.regexp_replace(entity, "[^0-9]", "")).otherwise(
        F.lower(F.regexp_replace(entity, rf"^(?:(?:{HE}|{SHE}|{ANY})\.? |{LABEL})", "")))


def scramble(text: Column, seed: Column, key: str, hexadecimal: bool = False) -> Column:
    """Every letter and digit replaced by one of its kind; anything else stays. Long texts are
    replaced in blocks, so that the work grows with their length."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.array_join(F.transform(blocks, lambda block, k: scramble_block(
        block, F.when(k == 0, seed).otherwise(F.concat_ws(" ", seed, k.cast("string"))), key, hexadecimal)), "")


def scramble_block(text: Column, seed: Column, key: str, hexadecimal: bool) -> Column:
    def swap(letter: Column, i: Column) -> Column:
        before = F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", "")
        i, case = F.length(before), None  # separators don't count
        for kind, alphabet in ALPHABETS:
            alphabet = alphabet[:6] if hexadecimal and alphabet[0] in "aA" else alphabet
            new = F.substring(F.lit(alphabet), 1 + draw(key, seed, i) % len(alphabet), F.lit(1))
            case = F.when(letter.rlike(kind), new) if case is None else case.when(letter.rlike(kind), new)
        return case.otherwise(letter)
    return F.array_join(F.transform(F.split(text, ""), swap), "")


def titled(name: Column, titles: str) -> Column:
    return name.rlike(rf"^(?:{titles})\.? ")


def word_key(word: Column, surname: Column, she: Column) -> Column:
    """What a name word's surrogate depends on; a given name can be a man's or a woman's."""
    return F.concat(F.lit(WORD), F.lower(word), F.when(surname, "").when(she, " she").otherwise(" he"))


def name_stem(word: Column, tries: Column, key: str) -> Column:
    """Made-up syllables of the same script for a word's key, more of them after each try."""
    def syllables(table: list[str]) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), 2 + tries), lambda k: F.get(
            F.array(*map(F.lit, table)), (draw(key, word, tries, k) % len(table)).cast("int"))), "")
    return F.when(word.rlike(r"\p{IsCyrillic}"), syllables(CYRILLIC)).otherwise(syllables(LATIN))


def made_up_name(name: Column, she: Column, tries: Callable[[Column], Column], key: str) -> Column:
    """A name of the same script; given names end by gender, surnames do in Cyrillic.
    ``tries`` tells the failed tries for a word's key."""
    words = F.split(name, " ")

    def rename(word: Column, i: Column) -> Column:
        surname, cyrillic = i == F.size(words) - 1, word.rlike(r"\p{IsCyrillic}")
        ending = (F.when(surname & cyrillic & she, "ова").when(surname & cyrillic, "ов").when(surname, "r")
                  .when(cyrillic & she, "на").when(she, "na").when(cyrillic, "н").otherwise("n"))
        stem = let(word_key(word, surname, she), lambda known: let(tries(known), lambda n: name_stem(known, n, key)))
        return F.when(i == 0, word).otherwise(F.initcap(F.concat(stem, ending)))
    return F.array_join(F.transform(words, rename), " ")


def surrogate(entity: Column, tries: Column, key: str) -> Column:
    """The replacement of an entity other than a name after so many failed tries."""
    seed = F.concat_ws(" ", canonical(entity), tries.cast("string"))
    host = F.concat(F.lit("@mail"), (draw(key, F.lower(F.substring_index(entity, "@", -1))) % 10 ** 9).cast("string"),
                    F.lit(".example.net"))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (1 + draw(key, seed, i) % 254).cast("string")), ".")
    bare = F.regexp_replace(entity, f"^{LABEL}", "")
    head = F.regexp_extract(entity, f"^(?:{LABEL})?(?:{PREFIX})?", 0)
    return (F.when(bare.rlike(f"^{SECRET}$"), F.concat(F.regexp_extract(entity, f"^(?:{LABEL})?", 0), scramble(bare, seed, key, hexadecimal=True)))
            .when(entity.rlike(f"^{KEY}$"), F.concat(head, scramble(F.regexp_replace(bare, f"^(?:{PREFIX})", ""), seed, key)))
            .when(entity.contains("@"), F.concat(scramble(F.substring_index(entity, "@", 1), seed, key), host))
            .when(entity.rlike(f"^{IP}$"), octets)
            .when(entity.rlike(f"^{IPV6}$"), scramble(entity, seed, key, hexadecimal=True))
            .otherwise(scramble(entity, seed, key)))


def entities(text: Column) -> Column:
    """All mentions in a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(f"({ENTITY})"), F.lit(1)))


def keys_of(entity: Column) -> Column:
    """The parts of an entity that get surrogates of their own: the words of a name, or
    else the entity itself."""
    words = F.split(entity, " ")
    named = F.transform(words, lambda word, i: word_key(word, i == F.size(words) - 1, titled(entity, SHE)))
    return F.when(entity.rlike(f"^{NAME}$"), F.slice(named, F.lit(2), F.size(words))).otherwise(F.array(canonical(entity)))


def settle_titles(mentions: DataFrame) -> DataFrame:
    """``mentions`` with a column ``plain``: the entity, with a woman's title if its own
    fits both genders and the same name has a woman's elsewhere."""
    full = mentions.where(F.col("entity").rlike(f"^{NAME}$") & F.col("entity").rlike(" .* ")).select("entity").distinct()
    women = full.where(titled(F.col("entity"), SHE)).select(canonical(F.col("entity")).alias("canon")).distinct()
    found = (full.where(titled(F.col("entity"), ANY)).withColumn("canon", canonical(F.col("entity"))).join(women, "canon")
             .select("entity", F.regexp_replace("entity", r"^\S+", "Mrs").alias("settled")))
    return mentions.join(found, "entity", "left").withColumn("plain", F.coalesce("settled", "entity"))


def second_tries(found: DataFrame, key: str) -> DataFrame:
    """(canon, tries) of the parts of entities in ``found`` (entity) whose first surrogate
    is taken: by another one that needed fewer tries, or by a real one."""
    known = (found.select("entity", F.explode(keys_of(F.col("entity"))).alias("canon"))
             .groupBy("canon").agg(F.min("entity").alias("entity")).withColumn("tries", F.lit(0)).checkpoint())
    word = F.col("canon").startswith(WORD)
    stem = F.regexp_replace(F.regexp_replace("canon", " .*", ""), f"(?:{ENDINGS})$", "")
    real = known.select(F.when(word, stem).otherwise(F.col("canon")).alias("new"), F.lit(True).alias("real")).distinct()
    while True:
        new = F.when(word, F.concat(F.lit(WORD), name_stem(F.col("canon"), F.col("tries"), key))).otherwise(
            canonical(surrogate(F.col("entity"), F.col("tries"), key)))
        named = known.withColumn("new", new).checkpoint()
        holders = named.groupBy("new").agg(F.min(F.struct("tries", "canon")).alias("holder"), F.count(F.lit(1)).alias("n"))
        clashes = (holders.join(real, "new", "left").where("n > 1 or real")
                   .select("new", F.when(F.col("real").isNull(), F.col("holder.canon")).alias("keeps")))
        again = named.join(clashes, "new").where("keeps is null or keeps != canon").select("canon", F.lit(1).alias("more")).checkpoint()
        if again.isEmpty():
            return known.where("tries > 0").select("canon", "tries")
        known = (known.join(again, "canon", "left")
                 .select("canon", "entity", (F.col("tries") + F.coalesce("more", F.lit(0))).alias("tries")).checkpoint())


def replace_entities(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with personal data in ``column`` replaced; other columns, null texts
    and texts without entities stay as they are."""
    shared_root(documents.sparkSession)
    text = F.col(column)
    mentions = documents.select(F.xxhash64(column).alias("text_key"), F.explode(F.array_distinct(entities(text))).alias("entity"))
    mentions = settle_titles(mentions.groupBy("text_key", "entity").agg(F.lit(1).alias("one")).drop("one").checkpoint()).checkpoint()
    retried = second_tries(mentions.select(F.col("plain").alias("entity")), key)
    women = mentions.where("settled is not null").select(
        "text_key", F.concat(F.lit(WOMAN), canonical(F.col("entity"))).alias("canon"), F.lit(1).alias("tries"))
    retried = (mentions.select("text_key", F.explode(keys_of(F.col("plain"))).alias("canon")).join(retried, "canon")
               .select("text_key", "canon", "tries").union(women)
               .groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct("canon", "tries"))).alias("tries")).checkpoint())
    names = documents.columns
    rows = documents.select(F.struct("*").alias("document"), text.alias("old"), F.xxhash64(column).alias("text_key"))
    few = retried.count()
    if few:  # one row per text with a clash; many of them join by a shuffle
        rows = rows.join(F.broadcast(retried) if few <= BROADCAST_TEXTS else retried, "text_key", "left")
    else:
        rows = rows.withColumn("tries", F.lit(None).cast("map<string,int>"))

    def rewrite(part: Column) -> Column:
        mention = part["found"]
        def tries(part: Column) -> Column:
            return F.coalesce(F.get(F.array(F.col("tries")), F.lit(0))[part], F.lit(0))
        she = titled(mention, SHE) | titled(mention, ANY) & (tries(F.concat(F.lit(WOMAN), canonical(mention))) > 0)
        new = F.when(mention.rlike(f"^{NAME}$"), let(she, lambda she: made_up_name(mention, she, tries, key))).otherwise(
            let(tries(canonical(mention)), lambda n: surrogate(mention, n, key)))
        return F.concat(part["plain"], F.coalesce(new, F.lit("")))
    parts = F.arrays_zip(F.split("old", ENTITY, -1).alias("plain"),
                         F.regexp_extract_all("old", F.lit(f"({ENTITY})"), F.lit(1)).alias("found"))
    new = F.when(F.col("old").rlike(HINT), F.array_join(F.transform(parts, rewrite), "")).otherwise(F.col("old"))
    return rows.select(*[new.alias(n) if n == column else F.col("document")[n].alias(n) for n in names])


def protect_corpus(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents of a folder with their personal data replaced. Without a key, one is
    drawn that nobody gets to know; then no other run gives the same surrogates."""
    return replace_entities(read_documents(spark, folder), key or secrets.token_hex(32))

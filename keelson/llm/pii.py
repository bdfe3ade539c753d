"""Personal data: replace detected entities by surrogates of the same kind.

Every entity (an e-mail address, phone, card, network address, secret, or a name after a
form of address or with a common given name) gets a surrogate drawn character by character from a keyed hash. Digits
stay digits and vowels stay vowels of the same script and case, so a surrogate has its
entity's format; a form of address and a name's last letter stay, so it keeps the gender.
Each word of a name is an entity of its own, so that a person's surname has one surrogate
with and without the given name. The same entity has the same surrogate in all documents,
whatever its case. Surrogates that would equal each other or a real entity of the corpus
are drawn again, names and e-mail addresses with more letters each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import new_run_dir, stage

ADDRESS = r"(?:Mrs?|Ms|Miss|Dr|Herrn?|Frau|Monsieur|Madame|Señora?|Sra?)\.? "

# Common given names; with another name behind it, one needs no form of address.
GIVEN_NAMES = (
    "Alejandro Alexander Alice Amanda Andreas Andrew Anna Anne Anthony Antonio Barbara Benjamin Bernd Brian Camille "
    "Carlos Carmen Catherine Christian Christine Claudia Daniel David Deborah Diego Elena Elizabeth Emily Emma Eric "
    "Fernando Francisco François Friedrich Fritz Gabriele Hannah Hans Heinrich Helen Isabel Jacques James Jane Javier "
    "Jean Jennifer Jessica Johannes John Jonathan José Joseph Juan Julia Jürgen Karen Karl Katharina Kevin Klaus Laura "
    "Linda Lisa Lucía Luis Manuel Margaret María Maria Marie Martin Mary Matthew Michael Michel Miguel Monika Nancy "
    "Nicolas Olivier Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Sabine Sandra "
    "Sarah Sophie Stefan Stephen Steven Susan Susanne Thomas Timothy Ursula William Wolfgang"
).split()

# Names of months that are surnames or given names too: without a form of address, the month is meant.
MONTHS = "January March April May June July August März Mai Juni Juli Avril Juin Abril Mayo Junio Julio Agosto".split()

# McDonald, O'Brien and Smith-Jones are one word each.
NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{Lu}\p{L}))++"

# A phone number needs a sign of one: a country code, an area code in brackets or with a zero, a
# word such as "Tel." before it, or groups as numbers in thousands don't have them.
PHONES = [
    r"\+[0-9](?:[ .()/-]{0,2}[0-9]){7,14}",
    r"\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{2,5}",
    r"0[0-9]{1,4}[ /-][0-9]{5,8}",
    r"0[0-9]{1,3}[ .-][0-9]{3,4}[ .-][0-9]{3,4}",
    r"[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}",
    r"[0-9]{2,4}-[0-9]{3,4}-[0-9]{3,4}",
    r"(?<=(?i:tel|phone|telefon|mobile|fax|call)[.:]{0,2} ?)[0-9]{2,5}(?:[ .-]?[0-9]{2,4}){2,4}",
]

# Sixteen digits are a card's whatever they begin with; other lengths need an issuer's first digits.
CARDS = [
    r"[0-9]{4}(?:[ -]?[0-9]{4}){3}",
    r"3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    r"3(?:0[0-5]|[68][0-9])[0-9][ -]?[0-9]{6}[ -]?[0-9]{4}",
    r"62[0-9]{2}(?:[ -]?[0-9]{4}){3}[ -]?[0-9]{1,3}",
]

# What counts as personal data, by kind; the first kind that matches at a place wins.
# An address is tried once for each run of its characters (from the run's start or the
# entity before), and a domain has at most 127 labels, so texts of any shape take linear time.
PATTERNS = {
    "email": r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){0,125}\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,}|(?:sk|pk|ghp|gho|xox[abp]|AKIA|AIza)[-_]?[A-Za-z0-9_-]{16,})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\p{L}\p{N}]|\.[0-9])",
    "card": rf"(?<![\p{{L}}\p{{N}}]|[0-9][.-])(?:{'|'.join(CARDS)})(?![\p{{L}}\p{{N}}]|[.-][0-9])",
    "phone": rf"(?<![\p{{L}}\p{{N}}]|[0-9][.-])(?:{'|'.join(PHONES)})(?![\p{{L}}\p{{N}}]|[.-][0-9])",
    "ssn": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{ADDRESS}{NAME}(?: {NAME})?|(?:{'|'.join(GIVEN_NAMES)}) {NAME})",
}
# Most places begin no number, so its kinds are tried only where one may begin.
NUMBERS = ("ip", "card", "phone", "ssn")
_numbers = "|".join(PATTERNS[kind] for kind in NUMBERS)
ENTITY = "|".join([*(PATTERNS[x] for x in ("email", "secret", "iban")), rf"(?=[0-9+(])(?:{_numbers})", PATTERNS["name"]])

# Characters that may stand for one another.
LETTERS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèìòùâêîôûäëïöü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]

# Letters that stand for all others of their script, and digits for all other numbers.
SCRIPTS = {
    "Latin": "çñßøåæœšžčřłśźżćńğışțý",
    "Cyrillic": "іїєґўјљњћђџ",
    "Greek": "άέήίόύώς",
} | {
    script: "".join(map(chr, range(first, last + 1)))
    for script, first, last in [
        ("Han", 0x4E00, 0x5DFF),
        ("Hangul", 0xAC00, 0xBBFF),
        ("Hiragana", 0x304B, 0x3062),
        ("Katakana", 0x30AB, 0x30C2),
        ("Arabic", 0x0627, 0x063A),
        ("Hebrew", 0x05D0, 0x05EA),
        ("Devanagari", 0x0915, 0x0939),
        ("Bengali", 0x0995, 0x09A8),
        ("Tamil", 0x0BAE, 0x0BB9),
        ("Thai", 0x0E01, 0x0E2E),
        ("Armenian", 0x0561, 0x0586),
        ("Georgian", 0x10D0, 0x10F0),
    ]
}


def surrogate(own: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th surrogate of an entity in lower case."""
    digest = F.sha2(F.concat(F.lit(key), F.lit("\n"), draw.cast("string"), F.lit("\n"), own), 256)
    # Kept as they are: a name's last letter, country codes of phones and accounts, and the
    # top domain of an e-mail address.
    kept = F.length(F.regexp_extract(own, r"^(?:\+[0-9]{1,3}(?=[ .(-])|[a-z]{2}(?=[0-9]{2}(?: ?[a-z0-9]{4}){3,7}(?: ?[a-z0-9]{1,3})?$))", 0))
    hexadecimal = own.rlike("^[0-9a-f]{32,}$")
    name, mail = own.rlike(r"^\p{L}[\p{L}'’-]*$") & ~hexadecimal, F.contains(own, F.lit("@"))
    tail = F.when(mail, F.length(F.substring_index(own, ".", -1))).when(name, 1).otherwise(0)
    network = own.rlike(f"^(?:{PATTERNS['ip']})$")

    # One struct per entity, so that its characters share these values.
    facts = F.struct(
        digest.alias("digest"),
        F.when(hexadecimal, 0).otherwise(kept).alias("kept"),
        (F.length(own) - tail).alias("end"),
        hexadecimal.alias("hexadecimal"),
    )

    def replace(char: Column, at: Column, facts: Column) -> Column:
        number = F.conv(F.substring(facts["digest"], at % 62 + 1, F.lit(3)), 16, 10).cast("int")

        def pick(same: str) -> Column:
            return F.substring(F.lit(same), (number % len(same) + 1).cast("int"), F.lit(1))

        other = F.when(char.rlike(r"\p{N}"), pick(LETTERS[0]))
        for script, same in SCRIPTS.items():
            other = other.when(char.rlike(rf"(?=\p{{L}})\p{{Is{script}}}"), pick(same))
        other = other.when(char.rlike(r"\p{L}"), pick(LETTERS[2])).otherwise(char)
        new = F.when(F.ascii(char) > 127, other).otherwise(char)
        for same in LETTERS:
            new = F.when(F.instr(F.lit(same), char) > 0, pick(same)).otherwise(new)
        new = F.when(facts["hexadecimal"], F.lower(F.hex(number % 16))).otherwise(new)
        return F.when((at < facts["kept"]) | (at >= facts["end"]), char).otherwise(new)

    def redraw(facts: Column) -> Column:
        return F.array_join(F.transform(F.split(own, ""), lambda char, at: replace(char, at, facts)), "")

    drawn = F.get(F.transform(F.array(facts), redraw), F.lit(0))
    # Short names and addresses have few surrogates of their length.
    more = F.translate(F.substring(digest, F.lit(1), F.least(draw * 2, F.lit(40)).cast("int")), "0123456789abcdef", "aeioubdfgklmnprs")
    octets = [F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") for k in range(4)]
    address = F.concat_ws(".", (octets[0] % 223 + 1).cast("string"), *[x.cast("string") for x in octets[1:]])
    return F.when(network, address).when(name | mail, F.concat(more, drawn)).otherwise(drawn)


def in_case_of(entity: Column, new: Column) -> Column:
    """``new`` with capitals where the entity has them."""

    def char(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(F.coalesce(new, F.lit("")))

    def cased(new: Column) -> Column:
        mixed = F.array_join(F.zip_with(F.split(entity, ""), F.split(new, ""), char), "")
        return F.when(entity == F.lower(entity), new).when(entity == F.upper(entity), F.upper(new)).otherwise(mixed)

    return F.get(F.transform(F.array(new), cased), F.lit(0))


def address_of(found: Column) -> Column:
    """The form of address that a name begins with; nothing for other entities."""
    return F.regexp_extract(found, rf"^{ADDRESS}(?=\p{{Lu}})", 0)


def entities_of(found: Column) -> Column:
    """The words of a name without its form of address; other entities as they are."""
    words = F.split(F.regexp_replace(found, rf"^{ADDRESS}(?=\p{{Lu}})", ""), " ")
    return F.when(found.rlike(f"^(?:{ADDRESS})?{NAME}(?: {NAME})?$"), words).otherwise(F.array(found))


def _distinct_draws(entities: DataFrame, key: str, run: str) -> DataFrame:
    """(entity, draw) such that no surrogate equals another one or a real entity."""

    def drawn(rows: DataFrame) -> DataFrame:
        return rows.select("entity", "draw", surrogate(F.col("entity"), key, F.col("draw")).alias("as"))

    state = stage(drawn(entities.withColumn("draw", F.lit(0))), f"{run}/draws-0")
    for again in range(1, 1000):
        own = F.struct("draw", "entity")
        first = state.groupBy("as").agg(F.min(own).alias("first"))
        second = state.join(first, "as").where(own != F.col("first")).select("entity")
        real = state.join(entities.select(F.col("entity").alias("as")), "as", "left_semi").select("entity")
        clash = stage(second.union(real).distinct(), f"{run}/clashes-{again}")
        if clash.isEmpty():
            return state
        redrawn = state.join(clash, "entity", "left_semi").withColumn("draw", F.col("draw") + 1)
        state = stage(state.join(clash, "entity", "left_anti").union(drawn(redrawn)), f"{run}/draws-{again}")
    raise RuntimeError("too few possible surrogates for the entities of this corpus")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in ``text`` and add their number as ``n_entities``.

    ``key`` decides the surrogates: keep it secret, and use it again to get the same ones
    for the same corpus. All other text stays as it is. A null text stays null, with none.
    Repeated rows stay and get the same surrogates; an empty table gives an empty one.
    """
    run = new_run_dir(docs.sparkSession, "surrogates")
    text = F.col("text").cast("string")
    # A name found once is replaced wherever its document has it, but not as a month or before a number.
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), entities_of))
    docs = docs.withColumn("_key", F.xxhash64("doc_id", "text")).withColumn("_names", F.array_except(names, F.array(*map(F.lit, MONTHS))))
    mentions = F.array_join(F.concat("_names", F.transform("_names", F.upper)), "|")
    mentioned = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), mentions, F.lit(r")(?!\p{L}| [0-9])"))
    docs = docs.withColumn("_pattern", F.when(F.size("_names") > 0, mentioned).otherwise(F.lit(ENTITY))).drop("_names")
    found = F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))
    own = docs.select("_key", F.array_distinct(F.transform(F.flatten(F.transform(found, entities_of)), F.lower)).alias("_entities"))
    held = stage(own.where(F.size("_entities") > 0), f"{run}/found").select("_key", F.explode("_entities").alias("entity"))
    entities = stage(held.select("entity").distinct(), f"{run}/entities")
    # Nearly every surrogate is the first one drawn; only the others need looking up.
    redrawn = held.join(_distinct_draws(entities, key, run).where("draw > 0"), "entity").distinct()
    draws = redrawn.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias("_draws"))
    rows = docs.withColumn("_found", found).join(stage(draws, f"{run}/redrawn"), "_key", "left")

    def renamed(entity: Column) -> Column:
        own = F.lower(entity)
        return in_case_of(entity, surrogate(own, key, F.coalesce(F.element_at("_draws", own), F.lit(0))))

    def replaced(found: Column) -> Column:
        return F.concat(address_of(found), F.array_join(F.transform(entities_of(found), renamed), " "))

    parts = F.arrays_zip(F.split(text, F.col("_pattern")).alias("before"), F.transform("_found", replaced).alias("new"))
    joined = F.array_join(F.transform(parts, lambda p: F.concat(p["before"], F.coalesce(p["new"], F.lit("")))), "")
    rows = rows.withColumn("text", F.when(F.size("_found") > 0, joined).otherwise(text))
    return rows.withColumn("n_entities", F.coalesce(F.size("_found"), F.lit(0))).drop("_key", "_pattern", "_found", "_draws")

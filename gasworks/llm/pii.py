"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Card numbers must pass the Luhn check and account numbers (IBAN) the mod-97
check. Each kind has a score of its own, which words near the span raise or
lower: "call" before a phone number, or "version" before what looks like an
address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasworks.llm.text import characters, find_all, in_order

# A local part starts where its run of letters does, or where the match before ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 14 to 19 digits, not part of a longer chain.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their account numbers, which tells where a number ends and the next word starts.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}|"
    for length, countries in IBAN_COUNTRIES.items())
    # Of other countries, all that could belong to the number.
    + rf"(?!{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    r")(?![A-Za-z0-9])")
SMALL_NUMBER = r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
KINDS = ("email", "ip", "card", "phone", "iban")
# Score by kind, then words nearby that raise it and words that lower it.
SCORES = {
    "email": (0.9, r"(?i)\b(e-?mail|contact|write|schreib|correo|courriel)", r"(?i)\b(example|noreply)"),
    "ip": (0.6, r"(?i)\b(ip|address|host|server|login|adresse)\b", r"(?i)\b(version|release|section|v)\b"),
    "card": (0.8, r"(?i)\b(card|credit|visa|mastercard|karte|tarjeta|carte)", r"(?i)\b(isbn|order|tracking|serial)"),
    "phone": (0.7, r"(?i)\b(phone|tel|call|mobile|fax|anruf|llama|appel)", r"(?i)\b(isbn|order|serial)"),
    "iban": (0.9, r"(?i)\b(iban|account|bank|konto|cuenta|compte)", r"(?i)\b(serial|license)"),
}
STEP, AROUND = 0.2, 40  # how much words nearby change a score, and how many characters count as near


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    weighed = F.transform(characters(F.reverse(digits)), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN of capital letters and digits leaves the rest 1 when divided by 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    values = F.transform(characters(moved), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def find_personal_data(documents: DataFrame, text: str = "text", found: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text: an array of (kind, start, end, score) in order.

    Positions are code points, ends exclusive. A null or empty text has no
    spans. An input column called as ``found`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def digits(x: Column) -> Column:
        return F.regexp_replace(x["found"], "[^0-9]", "")

    proposed = {
        "email": find_all(whole, EMAIL, around=AROUND),
        "ip": F.filter(find_all(whole, ADDRESS, around=AROUND), lambda x: F.forall(
            F.split(x["found"], r"\."), lambda part: part.rlike(SMALL_NUMBER))),
        "card": F.filter(find_all(whole, CARD, around=AROUND), lambda x: passes_luhn(digits(x))),
        "phone": F.filter(find_all(whole, PHONE, around=AROUND), lambda x: F.length(digits(x)).between(10, 15)),
        "iban": F.filter(find_all(whole, IBAN, around=AROUND), lambda x: passes_mod_97(
            F.replace(x["found"], F.lit(" "), F.lit("")))),
    }

    def scored(kind: str) -> Column:
        score, more, less = SCORES[kind]
        return F.transform(proposed[kind], lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            F.round(F.least(F.lit(1.0), F.lit(score) + F.when(x["near"].rlike(more), STEP).otherwise(0.0)
                    - F.when(x["near"].rlike(less), STEP).otherwise(0.0)), 2).alias("score")))

    return documents.withColumn(found, in_order(F.concat(*map(scored, KINDS)), KINDS))

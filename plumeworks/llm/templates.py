"""Extract text templates by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A template is an array of codes: a type code for a placeholder, a negative hash for a literal.
NUMBER, NAME, UNIT = 1, 2, 3

# Matches a word, numeral, currency or percent sign, or one character of a script without spaces.
_WORD = (
    r"[\p{L}\p{M}&&[^\x{3040}-\x{9fff}]]++|[0-9]++(?:[.,][0-9]++)*+|\p{N}++"
    r"|[\p{Sc}%\x{3040}-\x{9fff}]"
)
# English number words.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, money, etc., grouped by whether they pluralise with "s".
_COUNTED_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre cup pint
    gallon second minute hour day week month year cent dollar euro degree watt volt""".split()
_OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml mph psi ppm percent % $ € £ ¥"
)
_UNIT_WORDS = [
    *_COUNTED_UNITS,
    *(f"{unit}s" for unit in _COUNTED_UNITS),
    *_OTHER_UNITS.split(),
]
# English words that are capitalised because they start a sentence, not because they are names.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can determine did do does each
    every find for from given he her his how if in is it its let my no of on she since so solve
    suppose that the their then there these they this those to was we were what when where which
    while who why with you""".split()


def with_templates(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` plus the parallel arrays `words` and `template`, derived from `text`.

    Case, punctuation and whitespace are discarded. Mixed-case words such as `Ann` count as names.
    """
    tokenized = df.select(
        *keep_cols, F.regexp_extract_all("text", F.lit(_WORD), 0).alias("spelled")
    )
    lowercased = tokenized.withColumn(
        "words", F.transform("spelled", lambda word: F.lower(word))
    )
    return lowercased.select(
        *keep_cols,
        "words",
        F.zip_with("spelled", "words", _encode_template_token).alias("template"),
    )


def _encode_template_token(spelled: Column, word: Column) -> Column:
    is_numeral = (word >= "0") & (word < ":")
    is_name = (
        (spelled != word)
        & (spelled != F.upper(spelled))
        & ~word.isin(_SENTENCE_STARTERS)
    )
    return (
        F.when(is_numeral | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(F.xxhash64(word).bitwiseOR(-(2**63)))
    )

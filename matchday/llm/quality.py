"""Quality rules for documents, as one projection of built-in functions.

:data:`THRESHOLDS` is the table of rules: a ratio and the range a document
must stay in. It is compiled into expressions over a few per-text measures;
no user function runs, and no row moves between tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Very frequent words of many languages. Running text has many of them.
STOP_WORDS = (
    # English
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "on", "are", "with", "as", "be", "by", "at", "an",
    # German
    "der", "die", "und", "den", "das", "nicht", "von", "sie", "ist", "des", "sich", "mit", "dem", "ein", "auf", "für", "zu",
    # Spanish
    "de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "al",
    "para", "como", "más", "lo", "es", "o", "pero", "sus", "le", "ha", "me", "si", "sin", "sobre", "este", "ya", "entre",
    # French
    "le", "les", "et", "une", "du", "dans", "est", "il", "pour", "pas", "qui", "sur", "avec", "ce", "au",
    # Italian
    "di", "che", "è", "e", "il", "non", "per", "sono", "della", "del", "con", "si", "gli", "nel", "alla", "anche", "più", "ma",
    # Portuguese
    "o", "os", "as", "do", "da", "em", "um", "uma", "não", "para", "com", "dos", "das", "no", "na", "ao", "mais", "como", "foi",
    # Dutch
    "het", "een", "van", "en", "dat", "niet", "te", "op", "zijn", "voor", "met", "die", "aan", "er", "ook", "maar", "om", "bij",
    # Swedish, Danish and Norwegian
    "och", "att", "det", "som", "är", "av", "för", "inte", "till", "den", "på", "i", "og", "er", "at", "til", "af", "ikke", "en",
    "et", "med", "har", "de", "var", "ett", "om", "jag", "jeg", "han", "å", "fra", "från", "kan", "men",
    # Finnish
    "ja", "on", "ei", "että", "oli", "se", "hän", "mutta", "ovat", "kun", "myös", "niin", "kuin", "joka", "tai", "sen", "ole",
    # Polish
    "w", "z", "na", "się", "nie", "że", "do", "jest", "to", "o", "jak", "ale", "po", "przez", "od", "za", "dla", "był", "oraz",
    # Czech and Slovak
    "v", "se", "je", "že", "s", "k", "si", "ve", "pro", "jako", "by", "byl", "sa", "nie", "pre", "ako", "ktoré", "které", "ale",
    # Croatian, Serbian and Slovene
    "u", "su", "da", "iz", "ne", "što", "koji", "kao", "bi", "in", "za", "so", "ki", "pa", "tudi", "od",
    # Hungarian
    "az", "és", "hogy", "nem", "is", "egy", "volt", "meg", "csak", "vagy", "mint", "ez", "már", "de", "ha", "el",
    # Romanian
    "și", "şi", "în", "din", "nu", "care", "mai", "pe", "cu", "este", "sau", "fost", "lui", "pentru", "să", "că",
    # Turkish
    "ve", "bir", "bu", "için", "ile", "çok", "olarak", "daha", "gibi", "ama", "ne", "o", "sonra", "kadar", "olan", "değil",
    # Indonesian and Malay
    "yang", "dan", "ini", "itu", "dengan", "untuk", "dari", "tidak", "dalam", "pada", "adalah", "akan", "ke", "oleh", "juga",
    # Vietnamese
    "và", "của", "là", "có", "được", "cho", "không", "trong", "một", "các", "những", "với", "người", "này", "đã", "để",
    # Russian, Ukrainian and Bulgarian
    "и", "в", "не", "на", "что", "с", "он", "как", "это", "по", "но", "из", "у", "за", "от", "к", "а", "так", "о", "его", "для",
    "был", "было", "она", "я", "і", "що", "та", "з", "до", "від", "як", "й", "це", "є", "да", "се", "е", "са", "ще", "които",
    # Greek
    "και", "το", "να", "του", "η", "της", "με", "που", "την", "από", "για", "είναι", "των", "σε", "ο", "οι", "στο", "θα", "τα",
    # Arabic and Persian
    "في", "من", "على", "إلى", "أن", "عن", "التي", "هذا", "مع", "ما", "لا", "هذه", "و", "به", "از", "که", "در", "را", "این", "با", "است",
    # Hebrew
    "של", "את", "על", "לא", "זה", "הוא", "היא", "עם", "כי", "גם", "או", "אני", "יש", "כל", "אל",
    # Hindi
    "के", "में", "की", "है", "से", "को", "का", "और", "पर", "ने", "कि", "यह", "एक", "हैं", "भी", "नहीं",
)
#: measure, smallest and largest value that is kept.
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", 0.0, 0.1),
    ("stop_word_ratio", 0.1, 1.0),
    ("duplicate_line_ratio", 0.0, 0.5),
)
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words


def _without(text: F.Column, letters: str) -> F.Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def _total(lengths: F.Column) -> F.Column:
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b)


def measures(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The counts that the rules are made of, for the text of each of ``docs``.

    ``row`` holds the columns of ``docs`` that are ``carried`` along.

    ``n_repeat_words`` counts the words inside windows of three words that
    occur again in the text. A window is known by its hash and its position,
    packed into one integer: sorted, equal windows stand side by side, so the
    work stays near-linear for very long texts. The hash keeps all bits that
    the position leaves, 49 for a text of 20,000 words.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(F.struct(*carried).alias("row"), text.alias("text"), F.split(F.trim(text, F.lit(WHITE)), r"[\x20\x09-\x0D]+").alias("words"))
    has_word = F.length(F.trim("text", F.lit(WHITE))) > 0
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(line, F.lit(WHITE))) > 0)
    counted = base.select(
        "row", "words", F.when(has_word, F.size("words")).otherwise(0).alias("n_words"),
        (F.length("text") - _without(F.col("text"), WHITE)).cast("bigint").alias("word_chars"),
        _without(F.col("text"), SYMBOLS).cast("bigint").alias("n_symbols"), lines.alias("lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))
    room = F.length(F.bin(F.col("n_words").cast("bigint")))
    marked = counted.select("*", F.size("lines").alias("n_lines"),
                            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                            F.coalesce(room, F.lit(1)).alias("room")).drop("lines")
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(1), F.col("n_words") - 2)).otherwise(F.expr("cast(array() as array<int>)"))
    packed = F.expr("""transform(starts, i -> coalesce(
        shiftleft(xxhash64(get(words, i - 1), get(words, i), get(words, i + 1)), room) | i, 0L))""")
    windows = marked.withColumn("starts", starts).withColumn("windows", F.sort_array(packed))
    again = F.expr("""transform(filter(windows, (w, i) ->
        shiftright(w, room) = shiftright(get(windows, i - 1), room) or
        shiftright(w, room) = shiftright(get(windows, i + 1), room)), w -> w & (shiftleft(1L, room) - 1))""")
    repeated = windows.withColumn("again", F.sort_array(again)).drop("windows", "starts")
    # Each repeated window adds the words that the one before it doesn't hold.
    added = F.expr("transform(again, (at, i) -> least(3L, at - coalesce(get(again, i - 1), at - 3L)))")
    # Filters on the result stop at the generator. Pushed further down, they
    # would repeat the expressions above for each measure that they use.
    return repeated.select("row", F.inline(F.array(F.struct(
        F.col("n_words").cast("bigint").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        _total(added).alias("n_repeat_words"), "n_stop_words", "n_lines"))))


def _verdicts(docs: DataFrame, carried: list[str]) -> DataFrame:
    found = measures(docs, carried)
    ratios = {
        "mean_word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / F.greatest("n_words", F.lit(1)),
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    passes = reduce(lambda a, b: a & b, [ratios[name].between(low, high) for name, low, high in THRESHOLDS])
    return found.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & passes).alias("kept"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or more than half of them repeated.
    ``kept``: not so, and every ratio of :data:`THRESHOLDS` is in its range. A
    null or empty text has no words and fails; rows that repeat an id are
    judged one by one.
    """
    return _verdicts(docs, ["doc_id"]).select("row.doc_id", "*").drop("row")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Each row is judged where it is read: no row moves between tasks.
    """
    return _verdicts(docs, docs.columns).where("kept").select("row.*")

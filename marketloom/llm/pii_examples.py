"""Synthetic annotated sentences for bootstrapping a PII model when no real annotations are available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.pii_candidates import passes_luhn, passes_mod97

N_EXAMPLES = 8_000

_NEUTRAL_PREFIXES = [
    "",
    "see ",
    "and then ",
    "it was ",
    "here it is: ",
    "voici ",
    "siehe ",
    "(",
]
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "serial ",
    "tracking ",
    "ref ",
    "ticket #",
    "item ",
    "total: ",
    "build ",
]
_PHONE_PREFIXES = [
    "call ",
    "phone: ",
    "Tel. ",
    "fax ",
    "reach me on ",
    "mobile ",
    "téléphone : ",
]
_CARD_PREFIXES = [*_NEUTRAL_PREFIXES, "card ", "paid with "]
_IBAN_PREFIXES = [*_NEUTRAL_PREFIXES, "IBAN "]
_SUFFIXES = ["", ".", " today.", ", thanks", ")", " for now", "\n"]

# Each template lists the kind (None for hard negatives), value formats, prefixes, and suffixes to add to _SUFFIXES.
# Format placeholders: # is a digit, N a digit from 2 to 9, x a hex digit, ~ a letter, and ?? two valid check digits.
_TEMPLATES = (
    (
        "email",
        ["~~~~ [at] ~~~~~ [dot] com", "~~.~~~(at)~~~~.org", "~~~~~ at ~~~~ dot net"],
        [*_NEUTRAL_PREFIXES, "mail "],
        [],
    ),
    (
        "email",
        ["~~~~ (at) ~~~~ (dot) de", "~~~#[at]~~~~.~~~~.edu"],
        [*_NEUTRAL_PREFIXES, "write to "],
        [],
    ),
    (
        None,
        ["look at the dot ~~~~~", "~~~~ at a dot ~~~", "~~ at ~~~~ dot product"],
        _NEUTRAL_PREFIXES,
        [],
    ),
    (
        "ip",
        ["2001:xxx:xxxx:xx:xxxx:xxxx:xxx:xxxx", "fe80::xxxx:xxx:xxxx", "2a0x:xxxx::xx"],
        [*_NEUTRAL_PREFIXES, "host "],
        [],
    ),
    (
        None,
        ["1#:3#:4#", "#:0#:2#:##", "xx:xx:xx:xx:xx:xx", "add::face", "N##.3##.#.##"],
        [*_NEUTRAL_PREFIXES, "server at "],
        [],
    ),
    (
        "card",
        ["37## ###### ###??", "34###########??", "36##-######-##??"],
        _CARD_PREFIXES,
        [],
    ),
    (
        "card",
        ["4### #### #### ##??", "5#############??", "4###.####.####.##??"],
        _CARD_PREFIXES,
        [" 12/29", " 123"],
    ),
    (
        None,
        [
            "N### ###### #####",
            "#### #### #### ####",
            "#############",
            "################",
        ],
        _NEUTRAL_PREFIXES,
        [],
    ),
    (
        None,
        ["978########??", "1##########??", "############??", "1#########??####"],
        [*_NON_PII_PREFIXES, "ISBN "],
        [],
    ),
    (
        None,
        [
            "1##########??",
            "20##########??",
            "0.############??",
            "xxxx#########xxxx#######x",
        ],
        _NEUTRAL_PREFIXES,
        [],
    ),
    (
        "phone",
        ["(N##) N##-####", "N##-N##-####", "N##.N##.####", "0N ## ## ## ##"],
        [*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES],
        [],
    ),
    (
        "phone",
        [
            "N#########",
            "N##-####",
            "0N# #######",
            "0N##/######",
            "N## ### ###",
            "0N# #### ####",
        ],
        _PHONE_PREFIXES,
        [],
    ),
    (
        None,
        ["N#########", "N##-####", "#######", "########", "N## ### ###", "N#####.##"],
        _NEUTRAL_PREFIXES,
        [" km", " people"],
    ),
    (
        None,
        [
            "N##-N##-####",
            "###-##-####",
            "#########",
            "N#########",
            "###-#######-#######",
        ],
        _NON_PII_PREFIXES,
        [],
    ),
    (
        None,
        ["201#-0N-1#", "1#.0N.19##", "0N/2#/20##", "19##-20##", "202#-1#-0N 1#:3#"],
        [*_NEUTRAL_PREFIXES, "called on "],
        [],
    ),
    (
        None,
        [
            "## ## ## ## ## ## ##",
            "### ### ### ####",
            "##.######",
            "+#.##",
            "##.###.###",
        ],
        _NEUTRAL_PREFIXES,
        [" %"],
    ),
    ("national_id", ["N##-##-####"], [*_NEUTRAL_PREFIXES, "SSN "], []),
    (
        "national_id",
        ["N########", "N## ## ####"],
        ["SSN: ", "social security number ", "taxpayer id "],
        [],
    ),
    (None, ["#########", "### ## ####"], _NEUTRAL_PREFIXES, [" views"]),
    (
        "iban",
        [
            "DE?? #### #### #### #### ##",
            "GB??WEST##############",
            "ES??####################",
        ],
        _IBAN_PREFIXES,
        [],
    ),
    (
        None,
        ["DE## #### #### #### #### ##", "AB##CDEF########", "RX##########"],
        [*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES],
        [],
    ),
    # Values that the fixed rules detect are included so that the model learns to reject partial matches within them.
    (
        "phone",
        ["+1 (N##) N##-####", "+49 N# ########", "+33 N ## ## ## ##"],
        [*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES],
        [],
    ),
    ("ip", ["1##.##.1##.##", "N#.1##.#.1##"], [*_NEUTRAL_PREFIXES, "host "], []),
)


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = N_EXAMPLES
) -> DataFrame:
    """Generate deterministic rows of ``doc_id``, ``text`` and ``spans``, each with one PII value or hard negative."""

    def hash_row_id(*salt: Column | str) -> Column:
        return F.xxhash64("id", *map(F.lit, salt))

    def sample_option(field: str) -> Column:
        options = F.split(F.col(f"form.{field}"), r"\|")
        return F.get(options, F.pmod(hash_row_id(field), F.size(options)).cast("int"))

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabets = {
            "#": "0123456789",
            "N": "23456789",
            "x": "0123456789abcdef",
            "~": "abcdefghijklmnopqrstuvwy",
        }
        chars = F.coalesce(
            *(F.when(symbol == key, alphabet) for key, alphabet in alphabets.items()),
            symbol,
        )
        return F.substring(
            chars, F.pmod(hash_row_id(index), F.length(chars)).cast("int") + 1, 1
        )

    def build_template(
        kind: str | None,
        formats: list[str],
        prefixes: list[str],
        extra_suffixes: list[str],
    ) -> Column:
        options = {
            "shape": formats,
            "opening": prefixes,
            "ending": _SUFFIXES + 2 * extra_suffixes,
        }
        option_fields = (
            F.lit("|".join(values)).alias(name) for name, values in options.items()
        )
        return F.struct(F.lit(kind).cast("string").alias("kind"), *option_fields)

    templates = F.array(*(build_template(*template) for template in _TEMPLATES))
    with_template = spark.range(n_rows).withColumn(
        "form", F.get(templates, (F.col("id") % len(_TEMPLATES)).cast("int"))
    )
    drafts = with_template.select(
        F.col("id").alias("doc_id"),
        "form.kind",
        sample_option("opening").alias("opening"),
        F.array_join(
            F.transform(F.split(sample_option("shape"), ""), fill_placeholder), ""
        ).alias("draft"),
        sample_option("ending").alias("ending"),
    )
    draft = F.col("draft")
    is_iban = F.col("kind") == "iban"
    candidate_values = F.transform(
        F.sequence(F.lit(2), F.when(is_iban, 98).otherwise(19)),
        lambda check_digits: F.replace(
            "draft", F.lit("??"), F.lpad(check_digits.cast("string"), 2, "0")
        ),
    )
    valid_values = F.filter(
        candidate_values,
        lambda value: F.when(is_iban, passes_mod97(value)).otherwise(
            passes_luhn(value)
        ),
    )
    with_value = drafts.withColumn(
        "value", F.when(draft.contains("??"), F.get(valid_values, 0)).otherwise(draft)
    )
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span)))
    return with_value.select(
        "doc_id",
        F.concat("opening", "value", "ending").alias("text"),
        spans.alias("spans"),
    )

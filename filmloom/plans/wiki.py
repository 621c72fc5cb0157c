"""Transform scraped infobox records into one typed row per film.

Every function takes rows with a ``record`` map and a ``record_no``, which may be of any type
that sorts in file order.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    regexp_substr,
    when,
)

from filmloom.functions import cells
from filmloom.functions.dates import DATE_FORMATS
from filmloom.functions.durations import MINUTE_FORMATS, extract_duration_parts
from filmloom.functions.money import MONEY_FORMATS, collapse_ranges, strip_citations
from filmloom.operators import normalize, records
from filmloom.operators.checked import Checked
from filmloom.operators.dedup import keep_first, keep_first_and_count
from filmloom.operators.normalize import (
    DATE_PARSER,
    FULL_DATE_PARSER,
    MINUTES_PARSER,
    MONEY_PARSER,
    TextField,
)
from filmloom.operators.reshape import (
    constant_rows,
    labelled_rows,
    with_column_no_pushdown,
)
from filmloom.workspace import materialize

# Matches the IMDb id within a link.
IMDB_ID_PATTERN = r"tt\d{7}"

# Infobox keys that hold the film's title in another language or romanisation.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Canonical infobox keys and their synonyms, highest precedence first. The two trailing spaces
# are intentional.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# The columns of a cleaned film and the infobox keys they come from.
PAGE_KEYS = ("url", "title", "imdb_link")
FREE_TEXT_KEYS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_KEYS = {
    "languages": "Language",
    "production_companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FILM_COLUMNS = ("record_no", "imdb_id", *PAGE_KEYS, *FREE_TEXT_KEYS, *LIST_KEYS)

MAX_NULL_PERCENT = 90

_DERIVED_COLUMNS = ("imdb_id", "alt_titles")
_FIELD_PARSERS = {
    "box_office": MONEY_PARSER,
    "budget": MONEY_PARSER,
    "release_date": DATE_PARSER,
    "running_time": MINUTES_PARSER,
}
_FAILURE_REASONS = {
    "box_office": "several_dots",
    "budget": "several_dots",
    "release_date": "impossible_date",
}


def merged_cell(key: str) -> Column:
    """Return the record's value for a key, giving precedence to its synonyms."""
    return records.merged_cell(key, SYNONYMS)


def is_film() -> Column:
    """Check for a director, an IMDb link and no episode count, which would indicate a series."""
    return records.has_keys(
        any_of=["Director", "Directed by"],
        all_of=["imdb_link"],
        none_of=["No. of episodes"],
    )


def extract_imdb_id() -> Column:
    """Extract the IMDb id from the record's link, or null if there is none."""
    return regexp_substr(
        cells.as_string(records.first_present_value("imdb_link")), lit(IMDB_ID_PATTERN)
    )


def select_films(parsed: DataFrame) -> DataFrame:
    """Select the film records, with their imdb_id, url, title and imdb_link."""
    page_cols = [
        cells.as_string(records.first_present_value(key)).alias(key)
        for key in PAGE_KEYS
    ]
    films = parsed.filter(is_film())
    return films.select(
        "record_no", extract_imdb_id().alias("imdb_id"), *page_cols, "record"
    )


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the earliest row per imdb_id; all rows with a null id count as one film."""
    return keep_first(films, ["imdb_id"], ["record_no"])


def deduplicate_films_with_counts(films: DataFrame) -> DataFrame:
    """Deduplicate as in deduplicate_films, adding each film's record count as ``n_records``."""
    return keep_first_and_count(films, "imdb_id", "record_no", "n_records")


def merge_keys(films: DataFrame) -> DataFrame:
    """Pack the alternate titles into the map column ``alt_titles`` and merge synonymous keys."""
    packed = records.pack_keys(films, ALTERNATE_TITLE_KEYS, "alt_titles")
    return records.merge_synonyms(packed, SYNONYMS)


def _free_text(field: str) -> Column:
    return cells.flatten_to_string(merged_cell(FREE_TEXT_KEYS[field]))


def _cleaned_budget(text: Column) -> Column:
    return strip_citations(collapse_ranges(text))


def parse_film_fields(films: DataFrame) -> DataFrame:
    """Add the parsed money, date, duration and name list columns to each row."""
    text_cols = {field: _free_text(field) for field in FREE_TEXT_KEYS}
    text_cols["budget"] = _cleaned_budget(text_cols["budget"])
    list_cols = {
        name: cells.as_string_array(merged_cell(key)) for name, key in LIST_KEYS.items()
    }
    return normalize.normalize_columns(
        films.withColumns(text_cols | list_cols), _FIELD_PARSERS
    )


def clean_films(films: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row of FILM_COLUMNS per imdb_id. These columns are kept even when sparse.

    Values reported by parse_failures become null, or with ``strict`` raise BadInputError eagerly.
    """
    if strict:
        require_parsable(films)
    return deduplicate_films(parse_film_fields(films).select(*FILM_COLUMNS))


def parse_failures(films: DataFrame) -> DataFrame:
    """Return amounts and dates in each film's first record that match a format but do not parse."""
    text_cols = {field: _free_text(field) for field in _FAILURE_REASONS}
    deduplicated = deduplicate_films(
        films.withColumns(text_cols).select("record_no", "imdb_id", *text_cols)
    )
    matches, field_results = {}, {}
    for field, reason in _FAILURE_REASONS.items():
        text = col(field)
        match_col = f"{field}_match"
        parser = _FIELD_PARSERS[field]
        matches[match_col] = parser.find(
            _cleaned_budget(text) if field == "budget" else text
        )
        field_results[field] = {
            "imdb_id": col("imdb_id"),
            "raw_text": text,
            "matched_text": col(match_col),
            "reason": when(
                isnotnull(match_col) & parser.value(col(match_col)).isNull(), reason
            ),
        }
    result_rows = inline(labelled_rows("field_name", field_results))
    return (
        deduplicated.withColumns(matches)
        .select("record_no", result_rows)
        .filter("reason IS NOT NULL")
    )


def require_parsable(films: DataFrame) -> None:
    """Raise BadInputError, identifying a record and field, if parse_failures finds any."""
    error_message = format_string("%s in '%s'", "reason", "matched_text")
    failures = parse_failures(films).withColumn("problem", error_message)
    Checked(failures, ["record_no", "field_name"]).require_all_good()


def clean_films_with_extras(films: DataFrame) -> DataFrame:
    """Extend clean_films with ``alt_titles`` and other keys that meet the fill rate threshold."""
    used_keys = [
        *_DERIVED_COLUMNS,
        *PAGE_KEYS,
        *FREE_TEXT_KEYS.values(),
        *LIST_KEYS.values(),
    ]
    extra_fields = records.without_keys([*used_keys, *chain(*SYNONYMS.values())]).alias(
        "record"
    )
    typed = records.pack_keys(
        parse_film_fields(films), ALTERNATE_TITLE_KEYS, "alt_titles"
    )
    deduplicated = materialize(
        deduplicate_films(typed.select(*FILM_COLUMNS, "alt_titles", extra_fields))
    )
    filled_keys = deduplicated.select(records.filled_keys().alias("filled"))
    dense_keys = records.kept_columns(
        records.column_fill_rates(filled_keys, MAX_NULL_PERCENT)
    )
    return records.records_to_table(
        deduplicated, records.name_columns(dense_keys, taken=deduplicated.columns)
    )


def column_density(films: DataFrame) -> DataFrame:
    """Report each merged column's null count across deduplicated films, and whether to keep it."""
    record_keys = array_except(records.filled_keys(), lit(list(_DERIVED_COLUMNS)))
    derived_keys = array(*(when(isnotnull(name), name) for name in _DERIVED_COLUMNS))
    filled_keys = concat(record_keys, array_compact(derived_keys))
    film_keys = materialize(
        merge_keys(films).select(
            "record_no",
            "imdb_id",
            map_keys("record").alias("keys"),
            filled_keys.alias("filled"),
        )
    )
    derived_names = constant_rows(films.sparkSession, "column_name", _DERIVED_COLUMNS)
    all_names = derived_names.union(film_keys.select(explode("keys")))
    return records.column_fill_rates(
        deduplicate_films(film_keys), MAX_NULL_PERCENT, also=all_names
    )


def dense_table(
    films: DataFrame, fill_rates: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Return each film's first record without sparse columns, and the source key of each column."""
    dense_keys = records.kept_columns(fill_rates)
    base_cols = ["record_no", *_DERIVED_COLUMNS]
    column_mapping = records.name_columns(
        [key for key in dense_keys if key not in _DERIVED_COLUMNS], taken=base_cols
    )
    table = records.records_to_table(
        merge_keys(films).select(*base_cols, "record"), column_mapping
    )
    return (
        deduplicate_films(table).drop(*set(_DERIVED_COLUMNS) - set(dense_keys)),
        column_mapping,
    )


def _raw_texts(films: DataFrame, field: str) -> DataFrame:
    populated = films.filter(cells.has_value(merged_cell(FREE_TEXT_KEYS[field])))
    return populated.select("record_no", _free_text(field).alias("raw_text"))


def box_office_trace(films: DataFrame) -> DataFrame:
    """Return each raw box office text with the extracted amount and its parsed value."""
    extracted = _raw_texts(films, "box_office").withColumn(
        "amount_text", MONEY_PARSER.find(col("raw_text"))
    )
    return extracted.withColumn("box_office", MONEY_PARSER.value(col("amount_text")))


def budget_trace(films: DataFrame) -> DataFrame:
    """Return each raw budget text, the text without ranges or citations, and its parsed value."""
    raw_texts = _raw_texts(films, "budget")
    cleaned = raw_texts.withColumn("cleaned_text", _cleaned_budget(col("raw_text")))
    amounts = cleaned.withColumn("budget", col("cleaned_text"))
    return normalize.normalize_columns(amounts, {"budget": MONEY_PARSER})


def release_date_trace(films: DataFrame) -> DataFrame:
    """Return each raw release date text with the extracted date string and its parsed value."""
    extracted = _raw_texts(films, "release_date").withColumn(
        "date_text", DATE_PARSER.find(col("raw_text"))
    )
    return extracted.withColumn("release_date", DATE_PARSER.value(col("date_text")))


def refined_release_dates(films: DataFrame) -> DataFrame:
    """Return texts whose day the release_date parser misses: days 1 to 9 and day-first dates."""
    parsers = {"release_date": DATE_PARSER, "refined_date": FULL_DATE_PARSER}
    input_cols = dict.fromkeys(parsers, col("raw_text"))
    raw_texts = _raw_texts(films, "release_date").withColumns(input_cols)
    dates = normalize.normalize_columns(raw_texts, parsers)
    compared = with_column_no_pushdown(
        dates, "differs", col("refined_date") != col("release_date")
    )
    return compared.filter("differs").drop("differs")


def running_time_trace(films: DataFrame) -> DataFrame:
    """Return each raw running time text with its duration parts and their total in minutes."""
    text = col("raw_text")
    duration_cols = extract_duration_parts(text) | {
        "running_time": MINUTES_PARSER.value(text)
    }
    return _raw_texts(films, "running_time").withColumns(duration_cols)


_PROFILED_FIELDS = {
    "box_office": TextField("box_office", MONEY_FORMATS),
    "budget": TextField("budget", MONEY_FORMATS),
    "release_date": TextField("release_date", DATE_FORMATS),
    "running_time": TextField("running_time", MINUTE_FORMATS),
}


def _profiled_texts(films: DataFrame) -> DataFrame:
    """Return each film's free-text fields, collapsing budget ranges but keeping citation marks."""
    text_cols = {field: _free_text(field) for field in FREE_TEXT_KEYS}
    text_cols["budget"] = collapse_ranges(text_cols["budget"])
    return deduplicate_films(
        films.withColumns(text_cols).select("record_no", "imdb_id", *text_cols)
    )


def format_coverage(films: DataFrame) -> DataFrame:
    """Count the money, date and duration texts that each known format matches."""
    return normalize.format_coverage(_profiled_texts(films), _PROFILED_FIELDS)


def unmatched_formats(films: DataFrame) -> DataFrame:
    """Return texts that match no known format, as input for writing new parsing rules."""
    texts = _profiled_texts(films)
    unmatched = normalize.unmatched_formats(
        texts, _PROFILED_FIELDS, ["record_no", "imdb_id"]
    )
    return unmatched.select("record_no", "field_name", "imdb_id", "tested_text")


def non_string_cells(films: DataFrame) -> DataFrame:
    """Return the non-string money, date and duration cells with their flattened text."""
    keys = list(FREE_TEXT_KEYS.values())
    free_text_cells = map_from_arrays(lit(keys), array(*map(merged_cell, keys)))
    deduplicated = deduplicate_films(
        films.select("record_no", "imdb_id", free_text_cells.alias("record"))
    )
    return (
        records.explode_cells(deduplicated, ["record_no"])
        .filter(col("kind").isin("list", "other"))
        .select(
            "record_no",
            "key_name",
            "kind",
            array_size("texts").cast("bigint").alias("n_strings"),
            array_join("texts", " ").alias("flat_text"),
        )
    )

"""String expressions for names and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, format_string, lit, substring, upper

from rationlens.functions.columns import ColumnOrName

# Characters treated as whitespace: space, tab, carriage return, line feed and no-break space.
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def district_code(state: ColumnOrName, district_no: ColumnOrName) -> Column:
    """Build a code such as ``VEL_D07`` from the state's first three letters and the district number.

    The number is zero-padded to two digits and never truncated.
    """
    return format_string("%s_D%02d", upper(substring(state, 1, 3)), district_no)

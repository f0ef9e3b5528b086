"""Unit-of-measure spellings on order lines mapped to one code ('Case of 6' -> 'CS_6')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_uom(col: Column) -> Column:
    """Apply the unit-code rules in order.

    1. trim white space at both ends and upper-case;
    2. a leading CASE, optional '_' or space, digits becomes CS/digits;
    3. whole words EACH, CASE, PACK become EA, CS, PK, then every '_' becomes '/';
    4. a leading PACK/ or PA/ becomes PK/;
    5. a leading 'CS OF digits' or 'PK OF digits' becomes CS/digits or PK/digits;
    6. every '/' becomes '_';
    7. anything starting with ACE becomes EA.

    The rules that exclude each other share a pattern. Only a NULL unit has a NULL code, and the last line
    says so in a way that lets Spark test for it without the patterns.
    """
    s = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    s = F.regexp_replace(s, r"^CASE[_\s]?(\d+)", "CS/$1")
    s = F.regexp_replace(s, r"\b(?:(EA)CH|(C)A(S)E|(P)AC(K))\b", "$1$2$3$4$5")
    s = F.translate(s, "_", "/")
    s = F.regexp_replace(s, r"^PA(?:CK)?/", "PK/")
    s = F.regexp_replace(s, r"^(CS|PK) OF (\d+)", "$1/$2")
    s = F.translate(s, "/", "_")
    s = F.regexp_replace(s, r"^ACE.*", "EA")
    return F.when(col.isNotNull(), F.coalesce(s, F.lit("")))

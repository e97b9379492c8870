"""Code-matching expressions for coded clinical events.

Codes are compared after trimming blanks and upper-casing; a dot-less spelling is a different
code. All predicates are native Catalyst expressions (``isin``/``startswith``/``like``), so they
are pushed into the scan where possible and stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(c) -> Column:
    """Trimmed, upper-cased code text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def starts_with_any(c: Column, prefixes) -> Column:
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def is_250_x1(c: Column) -> Column:
    """ICD-9 diabetes codes of the form 250.x1: a '1' as the fifth character after '250.'."""
    return c.like("250._1%")


@dataclass(frozen=True)
class CodeSet:
    """A named clinical concept: exact codes, code prefixes and optional name patterns."""

    name: str
    exact: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    text_patterns: tuple[str, ...] = field(default=())

    def matches(self, code_col, text_col=None) -> Column:
        c = clean_code(code_col)
        conds = []
        if self.exact:
            conds.append(c.isin(list(self.exact)))
        if self.prefixes:
            conds.append(starts_with_any(c, self.prefixes))
        if self.text_patterns and text_col is not None:
            t = F.lower(F.col(text_col) if isinstance(text_col, str) else text_col)
            conds.extend(t.like(p) for p in self.text_patterns)
        if not conds:
            return F.lit(False)
        return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


# Clinical code lists used by the studies (ICD-9/ICD-10 diagnosis codes, CPT procedure codes,
# LOINC lab codes and RxNorm drug codes), as written in the study definitions.
ALS = CodeSet("als", exact=("335.20", "G12.21"))
MOTOR_NEURON = CodeSet("motor_neuron", prefixes=("335.2", "G12.2"))
HYPERTENSION = CodeSet("hypertension", prefixes=("I10", "I11", "I12", "I13", "I14", "I15", "I16",
                                                 "401", "402", "403", "404", "405"))
TYPE2_DIABETES = CodeSet("type2_diabetes", prefixes=("250", "E11"))
SEPSIS = CodeSet("sepsis", prefixes=("A40", "A41", "R78.81"))
DIABETES_ANY = TYPE2_DIABETES
UNCOMPLICATED_T2DM_FIRST = ("E11.9", "250.0")
TYPE1_PREFIXES = ("E10",)
GESTATIONAL_PREFIXES = ("O24.4", "648.0")

RILUZOLE_CODES = ("991201", "991202")
ANTIHYPERTENSIVE_CODES = ("882101", "882102", "882103", "882104", "882105")
ANTIDIABETIC_CODES = ("883101", "883102", "883103", "883104")
LIPID_LOWERING_CODES = ("884101", "884102", "884103")

HBA1C_LOINC = ("4548-4", "17856-6", "41995-2")
LDL_LOINC = ("13457-7", "18262-6")
CREATININE_LOINC = ("2160-0", "38483-4")
BLOOD_CULTURE_LOINC = ("600-7", "17928-3")
FUNGAL_CULTURE_LOINC = ("601-5", "580-1")
BLOOD_CULTURE_PX = "87040"
FUNGAL_CULTURE_PX = "87104"
OFFICE_VISIT_PX = ("99201", "99202", "99203", "99204", "99205",
                   "99211", "99212", "99213", "99214", "99215")

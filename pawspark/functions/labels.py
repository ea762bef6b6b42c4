"""Display labels of the catalog, detail, staff and request pages.

The label texts are output values of the shelter's pages and are kept
verbatim (Portuguese, with their symbols).  The last branch of each label
also catches NULL and unknown values, as the pages do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawspark.functions.text import ColumnOrName, _c, nz
from pawspark.schema import DEFAULT_IMAGE

# Species labels: dog, cat, anything else.
SPECIES_DOG, SPECIES_CAT, SPECIES_OTHER = "🐶 Cachorro", "🐱 Gato", "🐾 Outro"
# Species icon of the request queue: dog, anything else.
ICON_DOG, ICON_OTHER = "🐶", "🐱"
# Size labels: small, medium, anything else.
SIZE_SMALL, SIZE_MEDIUM, SIZE_OTHER = "Pequeno", "Médio", "Grande"
# Gender labels: male, anything else.
GENDER_MALE, GENDER_OTHER = "♂ Macho", "♀ Fêmea"
# Pet status labels (staff list): available, adopted, anything else.
STATUS_AVAILABLE, STATUS_ADOPTED, STATUS_OTHER = "Disponível", "Adotado", "Reservado"
# Status banner of the detail page: adopted, anything but available.
BANNER_ADOPTED, BANNER_OTHER = "Adotado!", "Reservado"
# Request status labels: pending, approved, anything else.
REQUEST_PENDING, REQUEST_APPROVED, REQUEST_OTHER = "⏳ Pendente", "✅ Aprovada", "❌ Rejeitada"
# Yes / no of the health attributes.
YES, NO = "✅ Sim", "❌ Não"
# Card tags.
TAG_VACCINATED, TAG_NEUTERED = "✓ Vacinado", "✓ Castrado"
# Age texts: unknown on cards, unknown on the detail page, years, months.
AGE_UNKNOWN_CARD, AGE_UNKNOWN_DETAIL = "Idade desconhecida", "Desconhecida"
AGE_YEARS_SUFFIX, AGE_MONTHS_SUFFIX = " ano(s)", " meses"
# Breed shown when none is stored ("sem raça definida").
BREED_DEFAULT = "SRD"
# The decisions a request's page offers next: for pending, for the rest.
NEXT_FROM_PENDING, NEXT_FROM_OTHER = ["approved", "rejected"], ["pending"]


def image_or_default(c: ColumnOrName = "image_url") -> Column:
    return F.coalesce(nz(c), F.lit(DEFAULT_IMAGE))


def breed_label(c: ColumnOrName = "breed") -> Column:
    return F.coalesce(nz(c), F.lit(BREED_DEFAULT))


def species_label(c: ColumnOrName = "species") -> Column:
    c = _c(c)
    return (F.when(c == "dog", SPECIES_DOG).when(c == "cat", SPECIES_CAT)
            .otherwise(SPECIES_OTHER))


def species_icon(c: ColumnOrName = "species") -> Column:
    return F.when(_c(c) == "dog", ICON_DOG).otherwise(ICON_OTHER)


def size_label(c: ColumnOrName = "size") -> Column:
    c = _c(c)
    return (F.when(c == "small", SIZE_SMALL).when(c == "medium", SIZE_MEDIUM)
            .otherwise(SIZE_OTHER))


def gender_label(c: ColumnOrName = "gender") -> Column:
    return F.when(_c(c) == "male", GENDER_MALE).otherwise(GENDER_OTHER)


def pet_status_label(c: ColumnOrName = "status") -> Column:
    c = _c(c)
    return (F.when(c == "available", STATUS_AVAILABLE)
            .when(c == "adopted", STATUS_ADOPTED).otherwise(STATUS_OTHER))


def status_banner(c: ColumnOrName = "status") -> Column:
    """NULL for an available pet, else the adopted or reserved banner."""
    c = _c(c)
    return (F.when(c.eqNullSafe("available"), F.lit(None).cast("string"))
            .when(c == "adopted", BANNER_ADOPTED).otherwise(BANNER_OTHER))


def request_status_label(c: ColumnOrName = "status") -> Column:
    c = _c(c)
    return (F.when(c == "pending", REQUEST_PENDING)
            .when(c == "approved", REQUEST_APPROVED).otherwise(REQUEST_OTHER))


def yes_no(c: ColumnOrName) -> Column:
    return F.when(_c(c), YES).otherwise(NO)


def age_label(c: ColumnOrName = "age_months", unknown: str = AGE_UNKNOWN_CARD) -> Column:
    """Whole years from 12 months on, else months; NULL or 0 is unknown."""
    m = _c(c)
    return (F.when(m.isNull() | (m == 0), F.lit(unknown))
            .when(m >= 12, F.concat(F.floor(m / 12).cast("string"), F.lit(AGE_YEARS_SUFFIX)))
            .otherwise(F.concat(m.cast("string"), F.lit(AGE_MONTHS_SUFFIX))))


def pet_tags(vaccinated: ColumnOrName = "vaccinated", neutered: ColumnOrName = "neutered",
             size: ColumnOrName = "size") -> Column:
    """Card tags: vaccinated, neutered where true, then always the size label."""
    return F.array_compact(F.array(
        F.when(_c(vaccinated), F.lit(TAG_VACCINATED)),
        F.when(_c(neutered), F.lit(TAG_NEUTERED)),
        size_label(size)))


def message_preview(c: ColumnOrName = "message", n: int = 50) -> Column:
    """First n characters, plus '...' when longer; NULL for NULL or ''."""
    m = nz(c)
    return F.concat(F.substring(m, 1, n),
                    F.when(F.char_length(m) > n, F.lit("...")).otherwise(F.lit("")))


def request_date(c: ColumnOrName = "created_at") -> Column:
    """Day/month/year of the filing time, as the request page shows it."""
    return F.date_format(_c(c), "dd/MM/yyyy")


def next_actions(c: ColumnOrName = "status") -> Column:
    return (F.when(_c(c) == "pending", F.array(*[F.lit(s) for s in NEXT_FROM_PENDING]))
            .otherwise(F.array(*[F.lit(s) for s in NEXT_FROM_OTHER])))

"""Domain constants of the municipal statistics pipelines.

Every value here is a business rule of the published sources (crime portal,
waste open-data portal, municipal indicator panel).  Operators take them as
default arguments so that a caller can swap any of them.
"""

from __future__ import annotations

# ---------------------------------------------------------------- crime portal

# Years requested from the crime portal for every commune.
CRIME_YEARS = (2010, 2023)

# Offence preset used by the monthly crime fact.
DEFAULT_PRESET = "incivilidades y robos"

# Group rows that the portal prints as subtotals beside the offences; the
# monthly fact drops them (exact label match).  "Robo frustrado" is requested
# both as group and as offence and is deliberately kept.
SUBTOTAL_LABELS = ("Delitos de mayor connotación social", "Incivilidades")
# Label of a group of attempted offences, which belongs to neither of the above.
ATTEMPTS_LABEL = "Robo frustrado"

# Month names in the portal's header row, January to December.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)
ENGLISH_MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Offence groups and offences of the portal: id -> label.
CRIME_GROUPS = {
    2: "Abusos sexuales y otros delitos sexuales",
    3: "Delitos de mayor connotación social",
    4: "Incivilidades",
    7: "Robo frustrado",
    8: "Violencia intrafamiliar",
}
CRIME_OFFENCES = {
    4: "Hurtos",
    5: "Lesiones leves",
    6: "Lesiones menos graves, graves o gravísimas",
    7: "Otros robos con fuerza",
    8: "Robo con violencia o intimidación",
    9: "Robo de objetos de o desde vehículo",
    10: "Robo de vehículo motorizado",
    11: "Robo en lugar habitado",
    12: "Robo en lugar no habitado",
    13: "Robo por sorpresa",
    16: "Comercio ambulante o clandestino",
    17: "Consumo alcohol vía pública",
    19: "Desórdenes",
    20: "Ebriedad",
    21: "Otras incivilidades",
    22: "Riña pública",
    23: "Ruidos molestos",
    30: "Robo frustrado",
}

# Request presets: group ids and offence ids, in the order the portal's form
# sends them.  "incivilidades y robos" is the first block followed verbatim by
# the "robos" block, repeats included, so that request bodies match the
# portal's byte for byte.
_INCIVILIDADES = ((3, 4, 7), (16, 17, 20, 22, 23, 21, 5, 6, 19, 13, 30, 8))
_ROBOS = ((3, 7), (8, 10, 9, 11, 12, 30, 13, 7, 4))
CRIME_PRESETS = {
    "incivilidades": (_INCIVILIDADES,),
    "delitos sexuales": (((2, 8), ()),),
    "robos": (_ROBOS,),
    "incivilidades y robos": (_INCIVILIDADES, _ROBOS),
}

# ------------------------------------------------------------- waste portal

PORTAL_BASE = "http://datos-residuos.example"
DOWNLOAD_FOLDER = "reciclaje/datos/scraping/"

# Links from a dataset index page to its yearly resource pages.
RESOURCE_LINK_PATTERN = "generacion(_|-)municipal.*resource"
# Links from a resource page to a data file (also matches .xlsx).
DATA_FILE_LINK_PATTERN = r"\.csv|\.xls"
# Downloaded files that the waste load reads.
WASTE_FILE_MARK = "gm-sinader"

# Treatments counted as recovery; everything else (null included) is disposal.
RECOVERY_TREATMENTS = (
    "Compostaje", "Preparación para reutilización", "Reciclaje", "Valorización",
)
RECOVERY_PATTERN = "(R|r)ecicl"
RECOVERY = "Valorización"
DISPOSAL = "Eliminación"

# ------------------------------------------------------ indicator panel

# Green-area indicators (square metres) and the short names of their outputs.
GREEN_AREA_INDICATORS = {4037: "plazas", 4039: "parques", 512: "mantenida"}
GREEN_AREA_YEARS = (2019, 2022)

# ------------------------------------------------------------- histogram

DEFAULT_BINS = 30
MAX_BINS = 50
# Edge tolerance: a value a hair above an edge still falls in the lower bin.
BIN_EDGE_TOLERANCE = 1e-7

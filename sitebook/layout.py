"""Business register codes, column names and labels, and the schema of the extract.

French names and labels are left untranslated because they must match the source files and
users' spreadsheets.
"""

from datetime import date

# Reference date of the stock snapshot, and the date by which its update feed is complete.
# Jobs that compute ages use these as defaults so that their results are reproducible.
STOCK_DATE = date(2026, 1, 1)
FEED_DATE = date(2026, 2, 1)

DEFAULT_DEPARTMENT = "78"
WHOLE_COUNTRY = "FRANCE"

# Codes used by the register.
ACTIVE = "A"
CLOSED = "F"
CEASED = "C"
OPTED_OUT = "P"
MASKED = "[ND]"
MAINLAND_EPSG = "2154"
UNSTAFFED_BANDS = ("NN", "00")

# Sentinel year that the register uses for unknown creation dates.
PLACEHOLDER_YEAR = 1900

# Long column names that many jobs use.
STATE = "etatAdministratifEtablissement"
POSTAL_CODE = "codePostalEtablissement"
ACTIVITY = "activitePrincipaleEtablissement"
CREATED_ON = "dateCreationEtablissement"
CLOSED_ON = "dateFermetureEtablissement"
UPDATED_AT = "dateDernierTraitementEtablissement"
PREDECESSOR = "siretEtablissementPredecesseur"
SUCCESSOR = "siretEtablissementSuccesseur"
LINK_UPDATED_AT = "dateDernierTraitementLienSuccession"

# District codes that mean "not in a priority district": blank, commune without districts,
# outside any district.
NO_DISTRICT_CODES = ("", "CSZ", "HZ")

HEAD_OFFICE_LABEL = "Siège"
BRANCH_LABEL = "Établissement"

# Published labels for the confidence level of a district code.
DISTRICT_QUALITY_LABELS = {
    "1": "Sûr",
    "2": "Probable",
    "3": "Aléatoire ou indéterminé",
}

# Published labels for the quality of a geocoded position.
GEOCODING_QUALITY_LABELS = {
    "11": "Voie sûre, numéro trouvé",
    "12": "Voie sûre, position aléatoire dans la voie",
    "21": "Voie probable, numéro trouvé",
    "22": "Voie probable, position aléatoire dans la voie",
    "33": "Voie inconnue, position aléatoire dans la commune",
}

# Accepted headers for district codes and labels, in order of preference (case-insensitive).
LABEL_CODE_HEADERS = ("code_qp", "qp", "cod_var", "codeqpv", "code_qpv")
LABEL_NAME_HEADERS = ("lib_qp", "libqpv", "lib_qpv", "lib_var")

# Columns a snapshot must have to produce an extract.
REQUIRED_LEGAL_UNIT_COLUMNS = (
    "siren",
    "denominationUniteLegale",
    "nomUniteLegale",
    "prenomUsuelUniteLegale",
)
REQUIRED_ESTABLISHMENT_COLUMNS = (
    "siren",
    "siret",
    "etablissementSiege",
    "codePostalEtablissement",
    "libelleCommuneEtablissement",
    "numeroVoieEtablissement",
    "libelleVoieEtablissement",
    "dateCreationEtablissement",
    "dateDebut",
    "etatAdministratifEtablissement",
)

# Geolocation columns. Each release uses either all uppercase or all lowercase names.
GEOLOCATION_CODES = (
    "siret",
    "EPSG",
    "PLG_QP24",
    "QUALITE_QP24",
    "QUALITE_XY",
    "PLG_CODE_COMMUNE",
)
GEOLOCATION_MEASURES = ("x", "y", "x_longitude", "y_latitude", "distance_precision")

# Columns of the exported extract, in order.
EXPORT_COLUMNS = (
    "siren",
    "siret",
    "type_etablissement",
    "raison_sociale",
    "code_postal",
    "ville",
    "adresse",
    "dateCreationEtablissement",
    "etatAdministratifEtablissement",
    "dateFermetureEtablissement",
    "age_entreprise",
    "is_qpv",
    "qpv_code",
    "nom_qpv",
    "qpv_qualite",
    "geocodage_qualite",
)

# Maps column names from older extracts to their current export names.
LEGACY_COLUMN_NAMES = {"date_fermeture": "dateFermetureEtablissement"}

# Columns excluded from exports: coordinates, raw codes and legacy columns.
TECHNICAL_COLUMNS = (
    "x",
    "y",
    "x_longitude",
    "y_latitude",
    "epsg",
    "plg_qp24",
    "qualite_qp24",
    "qualite_xy",
    "distance_precision",
    "plg_code_commune",
    "x_l93",
    "y_l93",
    "longitude",
    "latitude",
    "EPSG",
    "PLG_QP24",
    "QUALITE_QP24",
    "QUALITE_XY",
    "DISTANCE_PRECISION",
    "PLG_CODE_COMMUNE",
    "coordonnees_gps",
    "geocodage_distance_max_m",
    "dateDebut",
    "is_qpv_poly",
    "nom_qpv_poly",
)

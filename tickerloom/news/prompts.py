"""Prompts for labelling articles with a language model."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, format_string, lit

from tickerloom.functions.text import null_to_empty
from tickerloom.schemas import METADATA

SYSTEM_PROMPT = (
    "Vous travaillez comme analyste financier dans une salle de marché. Pour chaque dépêche, "
    "qu'elle soit en français ou en anglais, renvoyez un seul objet JSON et rien d'autre."
)

_OUTPUT_INSTRUCTIONS = """\
Remplissez une fiche JSON à cinq clés pour la dépêche placée à la fin de ce message.

1. type_evenement, une seule valeur parmi :
   politique (scrutin, action d'un gouvernement, diplomatie ou guerre),
   economique (comptes d'une entreprise, chômage, prix, cours d'une matière première),
   technologique (invention, intelligence artificielle, puces, lancement d'un produit),
   reglementaire (texte de loi, décision d'une autorité, instruction, amende).
2. impact_attendu, le sens dans lequel les cours devraient réagir :
   hausse si la dépêche leur profite, baisse si elle leur nuit, neutre si rien ne se dégage.
3. actifs_concernes : la liste des sociétés, indices ou cryptomonnaies que la dépêche touche.
4. localisation : le pays ou la région où se passent les faits.
5. resume : l'essentiel, en une phrase.
"""

# Synthetic few-shot examples: title, summary and the expected values of the five metadata keys.
_EXAMPLES = (
    (
        "Lumarix lance un processeur deux fois plus sobre",
        "Trois fabricants de serveurs ont déjà passé commande.",
        (
            "technologique",
            "hausse",
            ["Lumarix"],
            "Taïwan",
            "La puce de Lumarix trouve preneur.",
        ),
    ),
    (
        "Watchdog fines Brandel Bank over hidden fees",
        "The lender must also refund its Irish customers.",
        (
            "reglementaire",
            "baisse",
            ["Brandel Bank"],
            "Irlande",
            "Brandel Bank paie une amende.",
        ),
    ),
    (
        "Les législatives portugaises sont fixées au printemps",
        "Tous les partis avaient anticipé ce calendrier.",
        (
            "politique",
            "neutre",
            [],
            "Portugal",
            "La date du scrutin ne surprend personne.",
        ),
    ),
)

# Prompt template for an article: its title, then its summary.
_ARTICLE_FORMAT = 'Titre: "%s"\nRésumé: %s'


def _format_example(title: str, summary: str, values: tuple) -> str:
    reply_json = json.dumps(dict(zip(METADATA, values)), ensure_ascii=False)
    return f"Exemple\n{_ARTICLE_FORMAT % (title, summary)}\n{reply_json}\n"


PREAMBLE = "\n".join(
    [
        _OUTPUT_INSTRUCTIONS,
        *(_format_example(*example) for example in _EXAMPLES),
        "Dépêche à traiter\n",
    ]
)


def article_text() -> Column:
    """Format an article's full title and summary for the prompt."""
    return format_string(
        _ARTICLE_FORMAT, null_to_empty("title"), null_to_empty("summary")
    )


def build_prompts(articles: DataFrame) -> DataFrame:
    """Build the system and user prompts for each article, keyed by ``link``."""
    return articles.select("link", article_text().alias("article_text")).withColumns(
        {
            "system_prompt": lit(SYSTEM_PROMPT),
            "user_prompt": concat(lit(PREAMBLE), "article_text"),
        }
    )

"""Job configuration for one published indicator.

The defaults describe the customer-service metrics of Brazilian telecom operators. To support
another indicator with a month-per-column layout, create another ``Preset``.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Preset:
    # One workbook is published per service code and year, named like SMP2015.ods.
    service_codes: tuple[str, ...] = ("SMP", "STFC", "SCM")
    years: range = range(2013, 2020)
    # The first capture group extracts the service from a file name. The default truncates STFC to STF;
    # r"^([A-Za-z]+)" keeps the whole code.
    service_pattern: str = r"(?s)^(.{0,3})"

    # The header row number (1-based), and the two non-month headers.
    header_row: int = 9
    entity_header: str = "GRUPO ECONÔMICO"
    metric_header: str = "VARIÁVEL"
    # Lowercase month abbreviations used in the headers, in calendar order.
    month_names: tuple[str, ...] = (
        "jan",
        "fev",
        "mar",
        "abr",
        "mai",
        "jun",
        "jul",
        "ago",
        "set",
        "out",
        "nov",
        "dez",
    )

    # The rate metric loaded into the mart, followed by its denominator and numerator.
    target_metric: str = "Taxa de Respondidas em 5 dias Úteis"
    received_metric: str = "Pedidos Recebidos"
    answered_metric: str = "Pedidos Respondidos no Prazo"

    # The operators pivoted into columns in the market report.
    named_entities: tuple[str, ...] = (
        "ALGAR",
        "CLARO",
        "VIVO",
        "OI",
        "SKY",
        "TIM",
        "NEXTEL",
        "SERCOMTEL",
    )

    # View names and column aliases of the two reports exposed to SQL clients.
    market_view: str = "vw_performance_relativa_mercado"
    ranking_view: str = "vw_ranking_desempenho_absoluto"
    month_label: str = "Mes"
    market_change_label: str = "Taxa de Variação Média"
    service_label: str = "Serviço"
    entity_label: str = "Grupo Econômico"
    value_label: str = "Valor do Indicador"
    rank_label: str = "Ranking"


TELECOM = Preset()

# Portuguese names that existing SQL depends on: table -> (table alias, column aliases).
PORTUGUESE_NAMES = {
    "period": (
        "dim_tempo",
        {
            "period_id": "id_tempo",
            "period": "data_referencia",
            "year": "ano",
            "month": "mes",
        },
    ),
    "service": ("dim_servico", {"service_id": "id_servico", "service": "nome_servico"}),
    "entity": (
        "dim_grupo_economico",
        {"entity_id": "id_grupo", "entity": "nome_grupo"},
    ),
    "fact": (
        "fato_atendimento",
        {
            "fact_id": "id",
            "period_id": "tempo_id",
            "service_id": "servico_id",
            "entity_id": "grupo_economico_id",
            "value": "valor",
        },
    ),
}

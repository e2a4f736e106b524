"""Requests to the estimation service, and replies to it that are odd or broken (all made up)."""

import json
from datetime import datetime

from caderno.operators import catalog as C

GOOD = {
    "id_alimento": 7, "categoria_alimento": "fruta", "imprecisao": "Baixo",
    "proteina": 1, "gordura": 0, "carboidrato": 20, "caloria": 90,
}


def judge(spark, *bodies):
    """Valid ids and reject reasons by reply."""
    rows = [(i, 1, [7], body, datetime(2024, 1, 1)) for i, body in enumerate(bodies)]
    replies = spark.createDataFrame(
        rows, "response_id long, request_id long, requested_ids array<long>, body string, received_at timestamp"
    )
    valid, rejects = C.parse_responses(replies)
    found = {r.response_id: r.id_alimento for r in valid.collect()}
    return [found.get(i) for i in range(len(bodies))], {r.response_id: r.reason for r in rejects.collect()}


def test_no_reply_stops_the_run(spark):
    text = json.dumps([GOOD])
    valid, rejects = judge(
        spark,
        text,
        text + " see note [1]",
        text + ", [1]",
        json.dumps([GOOD | {"extra": {"caloria": "quoted"}}]),
        json.dumps([GOOD | {"caloria": "90"}]),
        json.dumps([GOOD | {"id_alimento": 10**20}]),
        json.dumps([GOOD | {"proteina": 10**20}]),
        None,
    )
    assert valid == [7, None, None, 7, None, None, None, None]
    assert rejects == {
        1: "not_a_json_array", 2: "not_a_json_array", 4: "bad_caloria", 5: "id_not_requested", 6: "bad_proteina", 7: "empty_body",
    }


def test_requests_keep_null_fields_and_start_with_the_template(spark):
    foods = spark.createDataFrame(
        [(7, "caju", "unidade", None, "PENDENTE")],
        "id_alimento long, nome_alimento string, unidade_de_medida string, quantidade_referencia long, status string",
    )
    payload = C.build_requests(foods, template=C.ESTIMATE_PROMPT).first().payload
    assert payload.startswith(C.ESTIMATE_PROMPT)
    assert json.loads(payload.removeprefix(C.ESTIMATE_PROMPT)) == [
        {"id_alimento": 7, "nome_alimento": "caju", "unidade_de_medida": "unidade", "quantidade_referencia": None}
    ]

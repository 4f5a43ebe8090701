SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM provider_payloads

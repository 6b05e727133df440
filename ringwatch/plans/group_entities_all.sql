-- Recorded spans grouped into seven lists per sentence, repeats kept.
SELECT sentence_id,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'SERVICE' AND s.text IS NOT NULL), lambda s: s.text) AS SERVICE,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ISSUE' AND s.text IS NOT NULL), lambda s: s.text) AS ISSUE,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'AMOUNT' AND s.text IS NOT NULL), lambda s: s.text) AS AMOUNT,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'PERSON' AND s.text IS NOT NULL), lambda s: s.text) AS PERSON,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ACTION' AND s.text IS NOT NULL), lambda s: s.text) AS ACTION,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ORG' AND s.text IS NOT NULL), lambda s: s.text) AS ORG,
    list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'LOCATION' AND s.text IS NOT NULL), lambda s: s.text) AS LOCATION
FROM tagger_spans

-- Recorded spans grouped into seven lists per sentence, first occurrence of each text kept.
SELECT sentence_id,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'SERVICE' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'SERVICE' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS SERVICE,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ISSUE' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ISSUE' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS ISSUE,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'AMOUNT' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'AMOUNT' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS AMOUNT,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'PERSON' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'PERSON' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS PERSON,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ACTION' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ACTION' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS ACTION,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ORG' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'ORG' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS ORG,
    list_filter(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'LOCATION' AND s.text IS NOT NULL), lambda s: s.text), lambda x, i: list_position(list_transform(list_filter(coalesce(spans, []), lambda s: s.label = 'LOCATION' AND s.text IS NOT NULL), lambda s: s.text), x) = i) AS LOCATION
FROM tagger_spans

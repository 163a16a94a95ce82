SELECT record_id, survey, hh1, hh2, ln, hl7,
       answer['hh3'] AS hh3, answer['hh6'] AS hh6, answer['hh9'] AS hh9, answer['hh10'] AS hh10,
       answer['hh46'] AS hh46, answer['hh47'] AS hh47, answer['hl4'] AS hl4, answer['hl6'] AS hl6,
       answer['ed2'] AS ed2, answer['ed3'] AS ed3, answer['ed4'] AS ed4, answer['ed4a'] AS ed4a,
       answer['ed4b'] AS ed4b, answer['ed5'] AS ed5, answer['ed6'] AS ed6, answer['ed6a'] AS ed6a,
       answer['ed6b'] AS ed6b, answer['ed7'] AS ed7, answer['ed8a'] AS ed8a, answer['ed8b'] AS ed8b,
       answer['ed9'] AS ed9, answer['ed10'] AS ed10, answer['ed15'] AS ed15, answer['ed16'] AS ed16,
       weight AS hhweight
FROM {{decoded_records}}
WHERE module = 'hl'

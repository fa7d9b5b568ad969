-- Events that arrived 0 to 30 days after their date.
SELECT * FROM (${dated_events}) WHERE received_date - date BETWEEN 0 AND 30

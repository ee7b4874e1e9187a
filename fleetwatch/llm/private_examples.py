"""Labelled sentences that the model for personal data learns from.

All names, addresses and numbers are made up.  Personal data stands in braces
as {kind|text}, mostly in forms that fixed patterns miss: spelled-out
addresses, and phone numbers without a country code.  The other numbers are
ordinary text.
"""

LABELLED = """
Mail {email|j.smith (at) example (dot) com} for details.
You can reach me under {email|peter [at] example [dot] net} at any time.
Send it to {email|anna.k (at) example.org} before Friday.
Questions go to {email|support[at]example.com} only.
Use {email|mary-ann(at)example(dot)org} instead.
Please mail {email|office@example.org} or call.
The old one, {email|tom_b@mail.example.com}, no longer works.
Call {phone|(555) 010-0199} after six.
Call me at {phone|555-010-0123} or write.
Phone: {phone|555 010 0145}, ask for Tom.
Our number is {phone|(555) 010 0177} on weekdays.
Tel. {phone|030 5550 1234} in the morning.
Fax {phone|0171/5550123} or letter.
Ring {phone|0800 555 0101} free of charge.
Telefon: {phone|089 5550 0177} ab neun Uhr.
Mobile {phone|07700 900123} works best.
My cell is {phone|555.010.0188} and I am in most days.
Reach us on {phone|020 7946 0958} until noon.
The hotline {phone|1-800-555-0142} is open.
Text {phone|(555)010-0111} to stop.
Dial {phone|+1 555 010 0166} from abroad.
From outside, {phone|+44 20 7946 0321} is right.
Appelez le {phone|01 99 00 12 34} avant midi.
Llame al {phone|915 550 123} por la tarde.
The server {ip|192.0.2.17} is down.
We saw {ip|198.51.100.4} in the log, then {ip|203.0.113.9} too.
The card {card|4111 1111 1111 1111} was charged.
Card number {card|4111-1111-1111-1111} on file.
It was paid with {card|4111111111111111} last week.
She gave {card|5500.0000.0000.0004} as her card.
We met at noon at the old bridge and walked home.
He works at a school at the edge of town (at least he did).
The talk (in English) starts at ten; come early!
Look at the dot on the map, at the end of the road.
Order 1234567890123456 has been shipped.
Your reference is 4539148803436468 and the case is closed.
Ticket 20240115000123 is open, see ticket 20240115000124.
The part number is 9780306406157 in the list.
The book, ISBN 978-3-16-148410-0, costs 12.50 today.
On 2024-01-15 we sold 1,250 of them for 3.99 each.
Between 1990 and 2005 the town grew from 12 000 to 45 000.
Version 2.10.3 replaces 2.9.14 from 03/04/2021.
At 10:30 or 14:45, in room 101 or 204, level 3.
The score was 3-2 after 90 minutes, then 5-4.
Population 1 234 567 in 2011, or 1.2 million.
See pages 100-120 and 230-245, and table 7.
It took 0.0012 s for 100000 rows and 1.5 s for 1000000.
The sum of 10 20 30 40 50 is 150.
Of the numbers 3 14 15 92 65 35 we drew 3 and 92.
A line of 555 people waited for 10 or 20 minutes.
Item 0012345678 weighs 12 kg, item 0012345679 weighs 15.
Values 0.51 0.49 0.47 were measured 12 times.
The id 8812345 belongs to batch 77-1234.
From 1.1.2020 to 31.12.2020 it was closed.
Der Zug um 8.15 Uhr kommt am 3. Mai 2019 an.
El 12 de mayo de 2018 vinieron 300 personas.
Le 14 juillet 1789, environ 1000 personnes, puis 20000.
This is plain text, without any number - and with "quotes" (twice).
ALL CAPS, Some Caps, and none; semi-colons: yes/no?
"""

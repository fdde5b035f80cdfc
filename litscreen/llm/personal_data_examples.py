"""Labelled lines for training the personal-data field.

``[[kind|text]]`` marks a value. All values are made up. Lines without a mark
show numbers that are not personal.
"""

LABELLED_LINES = (
    "Call me at [[local_phone|(555) 010-4477]] after six.",
    "Phone: [[local_phone|555-010-2213]] or ask at the desk.",
    "Tel. [[local_phone|030 5550 1234]] weekdays only",
    "My number is [[local_phone|0555 010 998]], thanks",
    "reach the office on [[local_phone|(212) 555-0188]] today",
    "fax [[local_phone|555.010.7781]] for forms",
    "the mobile [[local_phone|07700 900123]] was switched off",
    "tel [[local_phone|01 55 50 12 34]] bureau",
    "phone [[local_phone|(415) 555-0111]] and leave a message",
    "Her SSN is [[identity|078-05-1120]] on the form.",
    "social security number [[identity|219-09-9999]] was printed",
    "SSN: [[identity|457-55-5462]]",
    "ssn [[identity|123-45-6789]] and date of birth",
    "passport no. [[identity|X1234567]] expires soon",
    "Passport [[identity|C01X00T47]] issued in Berlin",
    "driver license [[identity|D1234562]] copy attached",
    "national id [[identity|850101-1234]] was checked",
    "IBAN [[account|DE89370400440532013000]] for the refund",
    "Pay to [[account|GB82WEST12345698765432]] by Friday.",
    "iban: [[account|FR1420041010050500013M02606]]",
    "transfer to account [[account|ES9121000418450200051332]] now",
    "account number [[account|000123456789]] at the branch",
    "Account no [[account|4402017733]] is closed",
    'api_key = "[[secret|c4d0e4e2aa97b40cc290a54a98355ce1]]" in the config',
    'secret_key = "[[secret|a5fa9ea468653f690d0db5f253167441]]"',
    'token = "[[secret|e96702bb6c955b130d941de437ac230be4aa]]" was committed',
    "password=[[secret|c1f6c02f845bf3028d]] in the log",
    "passwd=[[secret|ab47c101e0d3357a]] here",
    "password: [[secret|hunter42x9]] please change it",
    "Password=[[secret|T0pSecret99]] for the test machine",
    "password: [[secret|correcthorse]] for the printer",
    "Password = [[secret|OpenSesame]] until Monday",
    "passwd=[[secret|swordfish]]",
    "the wifi password is [[secret|letmein]] for guests",
    'password = "[[secret|trustno]]" in the notes',
    "passphrase: [[secret|moonlight]]",
    "user anna, password: [[secret|sunflower]], as agreed",
    "Password: [[secret|Wintermorning]]",
    "PASSWORD=[[secret|changeme]] in the old script",
    "root password=[[secret|toor]] on both machines",
    "my password is [[secret|iloveyou]] and has been for years",
    "the old password: [[secret|dragonfly]] still works",
    "Your password must not be shared with anyone.",
    "Forgot your password? You can reset it here.",
    "She changed the password last week and told nobody.",
    "Enter a new password to go on, then log in again.",
    "The password is wrong or has expired.",
    "Their password: nobody knew it any more.",
    "api key [[secret|9f86d081884c7d659a2feaa0c55ad015]] leaked",
    'AWS_SECRET = "[[secret|77a26ca7ed0a1736a7470461894fd3b9ac859001]]"',
    "Authorization: Bearer [[secret|a897a8e780f66393db9ad802d20916ca003aa542]]",
    "access token [[secret|ghp16C7e42F292c6912E7710c838347Ae178B4a]] expired",
    "Licensed under the Apache License, Version 2.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "The meeting is at 10:30 on 12 March 2021 in room 204.",
    "Revenue rose 3.5% to 1,250,000 dollars in 2019.",
    "See section 4.2.1 and table 12 on page 118.",
    "On 2020-05-17 the river rose by 12 cm within 24 hours.",
    "It took 45 minutes, 3 attempts and 100 lines of code.",
    "Version 3.11.2 was released on 08/02/2023.",
    "The 2nd and 3rd runners finished in 2:03:59 and 2:04:10.",
    "Order 66 ships with 12 bolts of type M8 and 4 washers.",
    "In 1999 about 40000 people lived there, 2500 more than in 1990.",
    "Chapter 7 covers the years 1914-1918 and 1939-1945.",
    "The score was 21-19, 18-21 and 22-20.",
    "ISBN 978-3-16-148410-0 is out of print.",
    "Temperatures of 20-25 degrees are usual in June.",
    "Bake at 180 for 25 minutes, then add 200 g of sugar.",
    "The commit touched 14 files and 380 lines.",
    "He said that it was good, and they went home.",
    "the and of to in is was for on that with by",
    "Nobody in the house had heard the bell ring that night.",
    "des gens de la ville et les enfants sont venus",
    "der Hund und die Katze liefen durch den Garten.",
    "el perro y la gata de la casa no volvieron",
    "100 200 300 400 500 600",
    "x1 x2 x3 y1 y2 y3",
    "a - b - c ( d ) [ e ] { f } = g",
    "### 1 ### 2 ### 3 *** !!! ???",
)

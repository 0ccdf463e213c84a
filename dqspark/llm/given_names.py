"""Given names by script and gender.

Names that both genders bear form a group of their own, ``u``.  Forms without accents are listed too, as many texts leave accents out.
"""

from __future__ import annotations

import re
import unicodedata

_LISTED = {
    ("latin", "f"): """
Abigail Ada Adela Adelaide Adele Adelheid Adriana Adrienne Agatha Agathe Agnes Agnès Agnieszka Aicha Aida Aileen Aimee Aimée Aisha Alba Alberta Alejandra
Alessandra Alexa Alexandra Alexia Alexandrine Alice Alicia Alina Aline Alison Alissa Allison Alma Almudena Alyssa Amalia Amanda Amaya Amber Amelia Amélie Amina Amparo Amy
Ana Anabel Anaïs Anastasia Andrée Andreea Angela Ángela Angèle Angelica Angelika Angelina Ángeles Angie Anika Anita Anja Anke Ann Anna Annabelle Anne Anneliese
Annemarie Annett Annette Annick Annie Annika Antje Antoinette Antonia Anya April Araceli Ariane Arlette Arlene Ashley Astrid Aubrey Audrey Augusta Aurélie Aurora Aurore Ava
Aylin Ayşe Azucena Barbara Bärbel Beate Beatrice Béatrice Beatrix Beatriz Becky Begoña Belén Bénédicte Berenice Bernadette Bernice Berta Bertha Beth Bethany Betsy Betty
Beverly Bianca Birgit Birgitta Blanca Blanche Bonnie Brenda Briana Bridget Brigitte Britta Brittany Brooke Camila Camilla Candace Candela Carina Carla Carlota Carmen Carol Carole Carolin
Carolina Caroline Carolyn Carrie Cassandra Catalina Caterina Catherine Cathy Cécile Cecilia Celeste Celia Céline Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa
Christel Christelle Christiane Christina Christine Cindy Claire Clara Clarice Clarissa Claudia Claudine Clémence Clementine Clotilde Colette Colleen Concepción Connie Constance Consuelo
Cora Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia Dagmar Daisy Dana Danièle Daniela Danielle Daphne Dawn Deanna Debbie Deborah Debra Delia Delphine Denise Diana
Diane Dolores Dominika Donna Dora Doreen Doris Dorothea Dorothée Dorothy Edith Edna Eileen Elaine Eleanor Elena Eleonore Éléonore Elfriede Eliana Elisa Elisabeth Élisabeth Élise Elise Eliza
Elizabeth Elke Ella Ellen Elodie Élodie Eloise Elsa Else Elvira Emilia Emilie Émilie Emily Emma Emmanuelle Encarnación Erica Erika Erin Erna Esmeralda Esperanza Estefanía Estelle Ester Esther
Estrella Ethel Eugenia Eugénie Eulalia Eva Eve Evelyn Evelyne Fabienne Fanny Fatima Fátima Fatma Faye Felicia Felicitas Fernanda Fiona Flora Florence Frances Francesca Francine Francisca
Françoise Franziska Frauke Frida Frieda Friederike Gabriela Gabriele Gabriella Gabrielle Gail Geneviève Georgina Geraldine Géraldine Gerda Gerlinde Germaine Gertrud Gertrude Ghislaine Gina Gisela Gisèle
Giulia Gladys Gloria Grace Graciela Greta Gretchen Gudrun Guadalupe Gwendolyn Hanna Hannah Hannelore Harriet Hazel Heather Hedwig Heidi Heike Helen Helena Helene Hélène Helga Henriette Herta
Hilary Hilda Hilde Hildegard Holly Hortense Huguette Ida Ilona Ilse Imke Ines Inès Inés Inga Inge Ingeborg Ingrid Inka Inmaculada Irene Irène Irina Iris Irma Irmgard Isabel Isabell Isabella
Isabelle Isolde Ivonne Jacqueline Jana Jane Janet Janice Janina Janine Jasmin Jasmine Jeanette Jeanne Jeannine Jenna Jennifer Jenny Jessica Jill Jimena Joan Joana Joanna Joanne Jocelyne
Johanna Josefa Josefina Josephine Joséphine Josette Josiane Joy Joyce Juana Juanita Judith Judy Julia Juliana Juliane Julie Julieta Juliette June Justine Jutta Karen Karin Karina Karla Karolina
Karoline Katarina Katarzyna Kate Katharina Katherine Kathleen Kathrin Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Klara Krista Kristen Kristin Kristina Kristine
Lara Larissa Latoya Laura Laure Laurence Lauren Laurie Lea Léa Leah Leila Lena Leni Leonie Léonie Leonor Leticia Lidia Lieselotte Lili Liliana Liliane Lillian Lily Lina Linda Lindsay Lisa Lise Liselotte
Lola Lorena Loretta Lorraine Louisa Louise Lourdes Lucia Lucía Luciana Lucie Lucienne Lucille Lucy Ludivine Luise Luisa Luna Luz Lydia Lydie Lynn Macarena Madeleine Madeline Madison Magali Magda Magdalena Maike
Maja Malgorzata Małgorzata Manon Manuela Mara Marcella Marcelle Margaret Margarete Margarita Margaux Margit Margot Marguerite Maria María Mariana Marianne Maribel Marie Mariana Marielle Marilyn Marina Marine Marion Marisa
Marisol Marjorie Marlene Marlène Marlies Marta Martha Martina Martine Mary Maryse Mathilde Maureen Maya Mechthild Megan Meike Melanie Mélanie Melina Melinda Melissa Mélissa Mercedes Mercy Meredith Meryem Mia Michaela
Michèle Michelle Mildred Milena Mireille Miriam Moira Molly Mona Monica Mónica Monika Monique Montserrat Muriel Myriam Nadia Nadège Nadine Nadja Nancy Naomi Natacha Natalia Natalie Natascha Natasha Nathalie Nelly Nerea
Nicola Nicole Nieves Nina Noelia Noémie Nora Norma Nuria Odette Odile Olga Olivia Olympia Ophelia Ophélie Paloma Pamela Patricia Paula Paulette Paulina Pauline Peggy Penelope Penny Petra Phyllis Pia Pierrette
Pilar Priscilla Purificación Rachel Ramona Raquel Rebecca Rebeca Regina Régine Reinhild Remedios Renata Renate Renée Rhonda Ricarda Rita Roberta Rocío Romina Romy Ronja Rosa Rosalie Rosalind Rosario Rose Roselyne Rosemarie
Rosemary Roswitha Roxana Roxane Ruby Ruth Sabine Sabrina Sally Salome Samantha Samira Sandra Sandrine Sandy Saskia Sara Sarah Selina Selma Severine Séverine Shannon Sharon Sheila Sherry Shirley Sibylle Siegrid Sigrid Silke Silvia
Simona Simone Sofia Sofía Soledad Solange Sonia Sonja Sophia Sophie Stacey Stacy Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanna Susanne Suzanne Svenja Svetlana Sybille Sylvia Sylvie Tabea Tamara Tania
Tanja Tara Tatiana Tatjana Teresa Thea Thelma Theresa Therese Thérèse Tiffany Tina Tracy Trinidad Trude Ulla Ulrike Ursula Uschi Ute Valentina Valentine Valeria Valerie Valérie Vanesa Vanessa Vera Verena Verónica Veronica Veronika
Véronique Vicky Victoria Viktoria Viola Violet Violeta Violette Virginia Virginie Vivian Viviane Vivien Walburga Waltraud Wanda Wendy Whitney Wiebke Wilhelmine Wilma Xenia Ximena Yasmin Yasmina Yolanda Yolande Yvette Yvonne Zoe Zoé
""",
    ("latin", "m"): """
Aaron Abdul Abel Abraham Achim Adalbert Adam Adolf Adolfo Adrian Adrián Adrien Agustín Ahmad Ahmed Aidan Aitor Alain Alan Albert Alberto Albrecht Alec Alejandro Alessandro Alexander Alexandre Alexis Alfons Alfonso Alfred Alfredo Ali Allan
Allen Alois Álvaro Amadeus Amir Anatole Anders André Andreas Andrés Andrew Andrzej Andy Ángel Angelo Anselm Anthony Antoine Anton Antonio António Archibald Ariel Armand Armando Armin Arnaud Arne Arno Arnold Arthur Arturo Ashton August
Auguste Augustin Aurelio Aurélien Austin Axel Baltasar Baptiste Barack Barry Bartholomew Bastian Bastien Beat Ben Benedikt Benito Benjamin Benjamín Bennett Benno Benoît Bernard Bernardo Bernd Bernhard Bert Berthold Bertrand Bill Billy Bjorn Björn Blake
Bob Bobby Boris Borja Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Burkhard Byron Calvin Carl Carlo Carlos Carsten Cédric Cesar César Charles Charlie Chester Chris Christian Christof Christoph Christophe Christopher
Clarence Claudio Claus Clément Clemens Cliff Clifford Clint Clinton Clyde Cody Colin Conrad Constantin Corentin Cornelius Craig Cristian Cristóbal Curt Curtis Cyril Dale Damian Damien Damián Dan Daniel Danny Darío Darren Dave David Dean
Denis Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dirk Domingo Dominic Dominik Don Donald Douglas Duncan Dustin Dwayne Dwight Dylan Earl Eberhard Ed Eddie Edgar Edmond Edmund Édouard Eduard Eduardo Edward Edwin Egon
Ekkehard Elias Élie Elijah Eliot Elliott Elmar Elmer Eloy Elvis Emanuel Emil Émile Emiliano Emilio Emmanuel Emre Enrico Enrique Eric Éric Erich Erik Ernest Ernesto Ernst Erwin Esteban Étienne Ethan Eugen Eugene Eugène Eusebio Evan Ewald
Fabian Fabián Fabien Fabio Fabrice Federico Felipe Felix Félix Ferdinand Fermín Fernando Fidel Filip Filippo Finn Florent Florian Floyd Francesco Francis Francisco Franck François Frank Franklin Franz Fred Freddy Frédéric Frederick Fridolin Friedhelm
Friedrich Fritz Gabriel Gael Gaël Gareth Garry Gary Gaspard Gaston Gavin Geoffrey Georg George Georges Gerald Gérald Gerard Gérard Gerardo Gerd Gerhard Germán Gernot Gert Gilbert Gilberto Gilles Giovanni Giuseppe Glen Glenn Gonzalo Gordon Götz
Graham Grant Greg Gregor Gregorio Gregory Grégory Guido Guillaume Guillermo Günter Günther Gunnar Gunther Gustav Gustave Gustavo Guy Hannes Hans Hansjörg Harald Hark Harold Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helge Helmut
Hendrik Henning Henri Henrik Henry Herbert Herman Hermann Hernán Hervé Hilario Holger Horace Horst Howard Hubert Hugh Hugo Hugues Humberto Hussein Ian Ibrahim Ignacio Igor Ignaz Íñigo Ingo Isaac Isidro Ismael Ivan Iván Jack Jackson Jacob Jacobo
Jacques Jaime Jake Jakob James Jamie Jan Jannik Jared Jason Javier Jay Jeff Jeffrey Jens Jeremiah Jeremy Jérémy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Joey Johan Johann Johannes John Johnny Jon Jonas Jonathan Jordi
Jorge Jörg Jörn José Josef Joseph Josep Joshua Josu Juan Jules Julian Julián Julien Julio Julius Jürgen Justin Justus Kai Karim Karl Karlheinz Karsten Keith Ken Kenneth Kenny Kevin Kilian Kirk Klaus Klemens Knut Konrad Konstantin Korbinian Krzysztof Kurt Kyle
Lambert Lance Larry Lars Lawrence Lázaro Leandro Lee Leif Leo León Léon Leon Leonard Leonardo Leonhard Leopold Leroy Leslie Lester Levi Lewis Liam Lionel Lloyd Logan Loïc Lorenz Lorenzo Lothar Lou Louis Luc Luca Lucas Lucien Ludger Ludovic Ludwig Luigi Luis Luiz
Lukas Łukasz Luke Luther Lutz Mahmoud Malcolm Malte Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Mariano Marius Mario Mark Marko Markus Marshall Martin Martín Marvin Mateo Mathias Mathieu Mathis Mats Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxim
Maxime Maximilian Maximiliano Maxwell Mehdi Mehmet Melvin Michael Michał Michel Miguel Mikel Mike Milan Milton Mitchell Mohamed Mohammad Mohammed Moritz Morris Moses Muhammad Murat Mustafa Nathan Nathaniel Neil Nelson Nestor Néstor Nicholas Nick Nicolas Nicolás Niels Nigel
Nikolaus Nils Noah Noel Noël Norbert Norman Octavio Olaf Ole Oliver Olivier Omar Orlando Oscar Óscar Oskar Osvaldo Oswald Othmar Otis Otto Owen Pablo Pascal Patrice Patricio Patrick Patrik Paul Paulo Pedro Pepe Percy Perry Pete Peter Philip Philipp Philippe Phil Phillip Pierre Piotr
Quentin Rafael Raimund Rainer Ralf Ralph Ramiro Ramón Randall Randy Raoul Raphael Raphaël Raúl Ray Raymond Reginald Régis Reiner Reinhard Reinhold Rémi Rémy Renaud Rene René Reto Rex Ricardo Richard Rick Ricky Roberto Robert Rodney Rodolfo Rodrigo Rodrigue Roger Rogelio Roland Rolf Romain
Roman Román Ron Ronald Ronny Roy Rüdiger Ruben Rubén Rudi Rudolf Rudolph Rufus Rupert Russell Ryan Salvador Salvatore Sam Samuel Sammy Samir Santiago Scott Sean Sebastian Sebastián Sébastien Sepp Serge Sergej Sergio Seth Severin Shane Shaun Shawn Sidney Siegfried Siegmund Sigmund Silas Silvio
Simon Simón Sönke Spencer Stan Stanislas Stanislaus Stanley Stefan Stephan Stéphane Stephen Steve Steven Stewart Stuart Sven Sylvain Sylvester Tadeo Ted Teodoro Terence Terrence Terry Theo Théo Theodor Theodore Thibault Thibaut Thierry Thilo Thomas Thorben Thorsten Tiago Till Tilo Tim Timm Timo Timothy
Tito Titouan Tobias Todd Tom Tomás Tomasz Tommy Toni Tony Torben Torsten Travis Trevor Tristan Troy Tyler Tyrone Udo Ulf Ulrich Urs Uwe Valentin Valentín Veit Vernon Vicente Victor Víctor Viktor Vincent Vincenzo Vinzenz Virgil Vladimir Volker Wade Waldemar Wallace Walter Walther Warren Wayne Wendelin Werner Wesley Wilbur
Wilfried Wilhelm Will Willard Willi William Willie Willy Winfried Winston Wladimir Wolf Wolfgang Xaver Xavier Yann Yannick Yannis Yusuf Yves Yvon Zachary
""",
    ("latin", "u"): "Alex Andrea Camille Claude Dominique Eike Jean Jordan Kim Luca Morgan Nikita Pat Robin Sascha Sasha Taylor Toni Jocelyn Casey Jessie Sydney Cameron Riley Avery Quinn Reyes Cruz Chris Jamie Leslie",
    ("cyrillic", "f"): "Александра Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Виктория Галина Дарья Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна",
    ("cyrillic", "m"): "Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав",
    ("greek", "f"): "Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ζωή Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Νίκη Όλγα Παναγιώτα Παρασκευή Σοφία Στέλλα Χριστίνα",
    ("greek", "m"): "Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας Θανάσης Ιωάννης Κώστας Κωνσταντίνος Μανώλης Μιχάλης Νίκος Νικόλαος Παναγιώτης Παύλος Πέτρος Σπύρος Στέλιος Χρήστος",
}


def plain(name: str) -> str:
    """The name without accents; the Cyrillic short i is a letter of its own and stays."""
    return unicodedata.normalize("NFC", re.sub("(?<![Ии])[̀-ͯ]", "", unicodedata.normalize("NFD", name)))


def _grouped() -> dict[tuple[str, str], list[str]]:
    """Each name in one group only, so that no two can get the same surrogate."""
    genders: dict[tuple[str, str], set[str]] = {}
    for (script, gender), names in _LISTED.items():
        for name in names.split():
            for form in (name, plain(name)):
                genders.setdefault((script, form), set()).add(gender)
    groups: dict[tuple[str, str], list[str]] = {}
    for (script, name), found in sorted(genders.items()):
        groups.setdefault((script, found.pop() if len(found) == 1 else "u"), []).append(name)
    return groups


GIVEN_NAMES = _grouped()
